"""Benchmark passages inside training documents, found by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words. A document that contains a window
contains all of its shingles, so it is enough to look for the rarest one; the places found are then
compared word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocurate.llm.storage import small_side, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(lower_text: Column) -> Column:
    return F.array_remove(F.split(lower_text, _BETWEEN_WORDS), "")


def words(text: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters, once A-Z are in lower case; null has none."""
    return _words(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower()))


def _folded_words(text: Column) -> Column:
    """Words in lower case. A capital sigma's lower case depends on what follows it, so both forms are one."""
    return _words(F.translate(F.lower(text), "ς", "σ"))


def _shingle(source: str, first: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(source, first + j) for j in range(size)])


def item_windows(items: DataFrame, id_column: str, text_column: str, window_words: int) -> DataFrame:
    """(item_id, window, length) for every run of ``window_words`` words; a shorter item is one window."""
    cut = items.select(F.col(id_column).alias("item_id"), words(F.col(text_column)).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    return (
        cut.select("item_id", "words", length.alias("length"), starts.alias("start"))
        .select("item_id", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("window"), "length")
        .distinct()
    )


def _found_shingles(source: DataFrame, shingles: DataFrame, size: int, count_words: bool) -> DataFrame:
    """Places of benchmark shingles in the documents, and with ``count_words`` a row at place -1
    for each document."""
    # Full lower-casing finds a superset of the places and is much cheaper; the comparison of the
    # words decides by A-Z only.
    cut = source.select("doc_id", "text_hash", _folded_words(F.coalesce("text", F.lit(""))).alias("words"))
    last = F.size("words") - size
    places = F.sequence(F.lit(-1), F.greatest(last, F.lit(-1))) if count_words else F.when(last >= 0, F.sequence(F.lit(0), last))
    rows = cut.select("doc_id", "text_hash", F.size("words").alias("n_words"), "words", F.explode(places).alias("place")).select(
        "doc_id", "text_hash", "n_words", "place", F.when(F.col("place") >= 0, _shingle("words", F.col("place"), size)).alias("shingle")
    )
    known = small_side(shingles.where(F.col("size") == size).select("shingle", F.lit(True).alias("known")))
    return rows.join(known, "shingle", "left").where("known or place = -1").drop("known")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    doc_text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Marks the words of ``docs`` that lie inside an occurrence of a window of a benchmark item.

    Returns one row per document: doc_id, n_words, n_hit (words inside any occurrence), item_ids
    (items with an occurring window, sorted as strings) and contaminated (n_hit > 0).

    A null text or one without words has no words and no hits, as an item or as a document. Items
    without an id mark words but are not listed. Rows that repeat an id are judged by their own text.

    The documents are read once to find and count the benchmark's shingles, without a shuffle while
    the benchmark is small. The texts are read again only to confirm candidates.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"), F.xxhash64(doc_text).alias("text_hash"))
    by_item = stored(item_windows(items, item_id, item_text, window_words), "item-windows")
    windows = by_item.select("window", "length").distinct()
    size = F.least("length", F.lit(SHINGLE_WORDS))
    sizes = [r[0] for r in windows.select(size).distinct().collect()] or [SHINGLE_WORDS]
    parts = []
    for n in sizes:
        cut = windows.where(size == n).select("window", "length", _folded_words(F.col("window")).alias("words"))
        places = F.explode(F.sequence(F.lit(0), F.size("words") - n))
        parts.append(
            cut.select("window", "length", "words", places.alias("offset")).select(
                "window", "length", "offset", F.lit(n).alias("size"), _shingle("words", F.col("offset"), n).alias("shingle")
            )
        )
    window_shingles = stored(reduce(DataFrame.unionByName, parts), "window-shingles")
    shingles = stored(window_shingles.select("size", "shingle").distinct(), "shingles")

    passes = [_found_shingles(source, shingles, n, count_words=i == 0) for i, n in enumerate(sizes)]
    found = stored(reduce(DataFrame.unionByName, passes), "found-shingles")
    hits = found.where("place >= 0")

    # All of a window must occur, so its rarest shingle alone is a sufficient prefix.
    rarity = hits.groupBy("shingle").agg(F.count("*").alias("places"))
    rarest = F.row_number().over(Window.partitionBy("window").orderBy("places", "offset"))
    occurring = window_shingles.join(rarity, "shingle", "left")
    prefixes = stored(
        occurring.withColumn("rank", rarest).where("rank = 1 and places is not null").select("shingle", "offset", "window", "length"),
        "prefixes",
    )
    start = F.col("place") - F.col("offset")
    candidates = stored(
        hits.join(prefixes, "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct(start.alias("start"), (start + F.col("length")).alias("end"), "window")).alias("candidates")),
        "candidates",
    )

    same_row = source["doc_id"].eqNullSafe(candidates["doc_id"]) & (source["text_hash"] == candidates["text_hash"])
    # Candidates grow with the corpus, so they are never broadcast, however few they are now. The
    # words are bound to a variable, so that they are cut once for all candidates of a text.
    confirmed = F.transform(
        F.array(words(F.col("text"))),
        lambda own: F.filter(
            "candidates", lambda c: F.array_join(F.slice(own, c["start"] + 1, c["end"] - c["start"]), " ") == c["window"]
        ),
    )[0]
    confirmed = stored(
        source.join(candidates.hint("merge"), same_row)
        .select(source["doc_id"], source["text_hash"], F.array_sort(confirmed).alias("places"))
        .where("size(places) > 0")
        .dropDuplicates(["doc_id", "text_hash"]),
        "confirmed",
    )
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("until"), F.lit(0).alias("hit")),
        lambda a, p: F.struct(
            F.greatest(a["until"], p["end"]).alias("until"),
            (a["hit"] + F.greatest(F.lit(0), p["end"] - F.greatest(a["until"], p["start"]))).alias("hit"),
        ),
        lambda a: a["hit"].cast("long"),
    )
    named = (
        confirmed.select("doc_id", "text_hash", F.explode(F.array_distinct(F.transform("places", lambda p: p["window"]))).alias("window"))
        .join(by_item.where("item_id is not null").select("window", F.col("item_id").cast("string").alias("item_id")), "window")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    rows = found.where("place = -1").select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"))
    hit = confirmed.select("doc_id", "text_hash", covered.alias("n_hit"))
    key = ("doc_id", "text_hash")
    for name, side in (("hit", hit), ("named", named)):
        side = side.select(*[F.col(c).alias(f"{name}_{c}") for c in key], *[c for c in side.columns if c not in key])
        rows = rows.join(
            side, F.col("doc_id").eqNullSafe(F.col(f"{name}_doc_id")) & F.col("text_hash").eqNullSafe(F.col(f"{name}_text_hash")), "left"
        ).drop(*[f"{name}_{c}" for c in key])
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )
