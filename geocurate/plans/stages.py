"""A curation run in stages, each of which is stored as it finishes.

Stored results belong to the content of the nine layers they were made from. A run that was stopped goes on
after its last finished stage, and starts over if the source has corrected a layer meanwhile.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from geocurate.operators.merge import merge_layers
from geocurate.operators.snapshots import content_digest
from geocurate.plans.curate import audit_report, clean_features
from geocurate.plans.publish import Warehouse
from geocurate.plans.views import active_map_view, event_view, name_published_views, registry_view
from geocurate.schemas import POLYGON_LAYERS, SNAPSHOT_LAYERS

STAGES = ("load", "merge", "audit", "clean", "views")


class StageOutcome(NamedTuple):
    """What a run did about one stage: done, reused or not reached; and the rows of its result."""

    stage: str
    outcome: str
    n_rows: int | None


def _results(stage: str, known: dict[str, DataFrame], event_type: DataFrame) -> dict[str, DataFrame]:
    """The tables of a stage, from the tables of those before it."""
    if stage == "load":
        return {name: known[name] for name in SNAPSHOT_LAYERS}
    if stage == "merge":
        return {"features_merged": merge_layers({name: known[name] for name in POLYGON_LAYERS})}
    register = known["process_register"]
    if stage == "audit":
        return {"audit_report": audit_report(known["features_merged"], register)}
    if stage == "clean":
        return {"features": clean_features(known["features_merged"], register)}
    return {
        "registry_view": registry_view(register, known["process_person"], known["person"], known["features"]),
        "event_view": event_view(known["process_event"], register, event_type),
        "active_map_view": active_map_view(known["features"]),
    }


def curate_in_stages(warehouse: Warehouse, layers: dict[str, DataFrame], event_type: DataFrame, last: str = STAGES[-1]) -> list[StageOutcome]:
    """Runs the stages up to ``last`` and returns the outcome of every stage.

    A stage is reused exactly if an earlier run over nine equal layers, in any order of rows, has finished it.
    Readers see the three views only when the last stage is through; all three change together.
    """
    digest = content_digest({name: layers[name] for name in SNAPSHOT_LAYERS})
    known, outcomes = dict(layers), []
    for stage in STAGES:
        if STAGES.index(stage) > STAGES.index(last):
            outcomes.append(StageOutcome(stage, "not reached", None))
            continue
        prefix = f"stages/{digest}/{stage}/"
        paths = {name.removeprefix(prefix): path for name, path in warehouse.current_tables().items() if name.startswith(prefix)}
        outcome = "reused" if paths else "done"
        if not paths:
            with warehouse.begin() as version:
                version.write_many({prefix + name: df for name, df in _results(stage, known, event_type).items()})
                paths = {name.removeprefix(prefix): path for name, path in version.commit(mode="stage").items()}
        found = {name: warehouse.read(name, paths) for name in paths}
        outcomes.append(StageOutcome(stage, outcome, sum(df.count() for df in found.values())))
        known |= found
    if last == STAGES[-1]:
        with warehouse.begin() as version:
            for name, path in paths.items():
                version.include(name, path)
            version.commit(mode="views")
        name_published_views(warehouse)
    return outcomes
