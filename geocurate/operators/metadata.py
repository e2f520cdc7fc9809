"""Dashboard card dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.schemas import STAMPED_CARD_IDS


def stamp_metadata(metadata: DataFrame, as_of: dt.date | str | None = None, ids=STAMPED_CARD_IDS) -> DataFrame:
    """Sets ``reference_date`` to ``as_of`` (default: today) for the given card ids.

    Other rows keep their date, NULL included, and absent ids are not added. Stamping twice with
    the same date changes nothing.
    """
    stamp = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return metadata.withColumn(
        "reference_date", F.when(F.col("id").isin(list(ids)), stamp).otherwise(F.col("reference_date"))
    )


# The same result as a DuckDB SQL statement, for tests, of a stamp dated today.
STAMP_METADATA_SQL = """
SELECT id, card, CASE WHEN id IN (1, 6, 7) THEN current_date ELSE reference_date END AS reference_date
FROM dashboard_metadata
"""
