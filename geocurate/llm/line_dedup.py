"""Removal of repeated passages: windows of three lines, and long runs of words however they are cut."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocurate.llm.storage import stored

WINDOW_LINES = 3
# Of CHOICES neighbouring words, the one with the smallest hash starts a window of RUN_WORDS words.
# So equal runs of PASSAGE_WORDS words have a window in common, wherever they stand.
PASSAGE_WORDS = 50
CHOICES = 16
RUN_WORDS = PASSAGE_WORDS - CHOICES + 1
# A line ends at a line feed, or within it at the end of a sentence. The ends stay with the words.
_WORD_ENDS = r"(?<=[ \t\r\n])(?:(?=[^ \t\r\n])|(?<=\n)|(?<=[.!?] ))"
_LINE_ENDS = ("\n", ". ", "! ", "? ")
_BLANK = " \t\r\n"


def pieces(text: Column) -> Column:
    """The words of a text with the white space after them; joined, they give the text again."""
    return F.split(text, _WORD_ENDS)


def _ends_line(piece: Column) -> Column:
    ends = [F.endswith(piece, F.lit(end)) for end in _LINE_ENDS]
    return ends[0] | ends[1] | ends[2] | ends[3]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _line_windows(own: Column) -> Column:
    """Every three consecutive lines of the given words, without the white space around each line."""
    last_word = F.size(own) - 1
    inner = F.array_compact(F.transform(own, lambda piece, i: F.when(_ends_line(piece) & (i < last_word), i + 1)))

    def line_hash(starts: Column, i: Column) -> Column:
        first = starts[i]
        return F.xxhash64(F.btrim(F.array_join(F.slice(own, first + 1, starts[i + 1] - first), ""), F.lit(_BLANK)))

    def windows(starts: Column, lines: Column) -> Column:
        def window(i: Column) -> Column:
            return _window(starts[i], starts[i + WINDOW_LINES], [lines[i + j] for j in range(WINDOW_LINES)])

        found = F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES), window)
        blank = F.xxhash64(*[F.xxhash64(F.lit(""))] * WINDOW_LINES)
        return F.when(F.size(lines) >= WINDOW_LINES, F.filter(found, lambda w: w["hash"] != blank)).otherwise(_none())

    def with_lines(starts: Column) -> Column:
        lines = F.transform(F.sequence(F.lit(0), F.size(starts) - 2), lambda i: line_hash(starts, i))
        return _bound(lines, lambda found: windows(starts, found))

    return _bound(F.concat(F.array(F.lit(0)), inner, F.array(F.size(own))), with_lines)


def _word_windows(own: Column, only_spaces: Column) -> Column:
    """The chosen runs of RUN_WORDS of the given words, without the white space between them.

    ``only_spaces`` tells whether the text has no other white space than spaces and line feeds, which are
    quickly removed.
    """
    half = RUN_WORDS // 2

    def windows(hashes: Column) -> Column:
        # Half of each hash gives way to the word's place.
        keys = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-(1 << 32))) + i)

        def window(key: Column) -> Column:
            place = key.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
            # Each word is hashed once for both hashes of the run.
            halves = F.array(F.xxhash64(F.slice(hashes, place + 1, half)), F.xxhash64(F.slice(hashes, place + 1 + half, RUN_WORDS - half)))
            return _bound(halves, lambda parts: _window(place, place + RUN_WORDS, [parts]))

        least = _bound(_bound(keys, lambda k: _least_of_four(k, 1)), lambda k: _least_of_four(k, 4))
        chosen = F.array_distinct(F.slice(least, 1, F.size(hashes) - PASSAGE_WORDS + 1))
        blank = F.xxhash64(F.array(*[F.xxhash64(F.array_repeat(F.xxhash64(F.lit("")), n)) for n in (half, RUN_WORDS - half)]))
        return F.filter(F.transform(chosen, window), lambda w: w["hash"] != blank)

    quick = F.transform(own, lambda piece: F.xxhash64(F.trim(F.replace(piece, F.lit("\n"), F.lit("")))))
    hashes = F.when(only_spaces, quick).otherwise(F.transform(own, lambda piece: F.xxhash64(F.btrim(piece, F.lit(_BLANK)))))
    return F.when(F.size(own) >= PASSAGE_WORDS, _bound(hashes, windows)).otherwise(_none())


def _least_of_four(values: Column, step: int) -> Column:
    """For each value, the least of it and the next three that are ``step`` places apart; done with steps
    of 1 and 4, that is the least of CHOICES neighbours."""
    return F.transform(values, lambda own, i: F.least(own, *[F.get(values, i + step * j) for j in (1, 2, 3)]))


def _none() -> Column:
    return F.array().cast("array<struct<place:int,end:int,hash:bigint,second_hash:int>>")


def _window(place: Column, end: Column, hashes: list[Column]) -> Column:
    """A window with 96 bits of hashes, so that different windows are never taken for equal."""
    return F.struct(place.alias("place"), end.alias("end"), F.xxhash64(*hashes).alias("hash"), F.hash(*hashes).alias("second_hash"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes every later occurrence of three consecutive lines, and of PASSAGE_WORDS words, from the
    texts of ``docs``.

    A line that holds several sentences counts as several lines, so passages are found however they
    are wrapped. Passages of PASSAGE_WORDS words are found wherever lines end; shorter ones
    of RUN_WORDS words or more may be. Occurrences are ordered by id and place. What lies inside any
    later occurrence goes, so all that is removed still stands at an earlier place. Lines may be of any length, so short menus and
    footers go too; only three blank lines are left alone, as are texts of fewer than three lines.

    Returns every row and column of ``docs`` with the shortened text, and removed_lines (lines cut in
    whole or in part, 0 if none),
    in place of a column of that name. Null texts stay null. Rows that repeat an id and a text count
    as one document.

    The windows are stored, and only their hashes are shuffled to find the repeated ones. Then texts meet only the ranges to cut out of them. All these tables grow with
    the corpus, so none is broadcast.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    only_spaces = ~F.col("text").contains("\t") & ~F.col("text").contains("\r")
    both = _bound(pieces(F.col("text")), lambda own: F.concat(_line_windows(own), _word_windows(own, only_spaces)))
    texts = stored(source.select("doc_id", F.hash("text").alias("text_hash"), both.alias("windows")), "windows")
    hashes = texts.select(F.explode("windows.hash").alias("hash"))
    repeated = stored(hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-windows")
    windows = texts.select("doc_id", "text_hash", F.inline("windows"))
    places = stored(
        windows.join(repeated.hint("merge"), "hash").select("hash", "second_hash", F.struct("doc_id", "text_hash", "place").alias("at"), "end"),
        "window-places",
    )
    firsts = stored(places.groupBy("hash", "second_hash").agg(F.min("at").alias("first")), "first-windows")
    later = places.join(firsts, ["hash", "second_hash"]).where("at > first").select("at.*", "end")

    by_text = Window.partitionBy("doc_id", "text_hash").orderBy("place", "end").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("place") > F.max("end").over(by_text), F.lit(True))
    ranges = (
        later.groupBy("doc_id", "text_hash", "place")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", opens.cast("int"))
        .withColumn("range", F.sum("opens").over(by_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_hash", "range")
        .agg(F.min("place").alias("first"), F.max("end").alias("end"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("_cuts"))
    )
    cuts = stored(ranges.select(F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"), "_cuts"), "cuts")

    def kept(own: Column) -> Column:
        """The text between the ranges; ranges are few, and each word is copied once."""

        def between(i: Column) -> Column:
            first = F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0))
            return F.slice(own, first + 1, F.coalesce(F.get("_cuts", i)["first"], F.size(own)) - first)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_cuts")), between)), "")

    text = F.col(f"`{text_column}`")
    def lines_cut(own: Column) -> Column:
        """Lines that the ranges touch; two ranges can touch the same line."""

        def touched(i: Column) -> Column:
            cut, before = F.get("_cuts", i), F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(1))
            same_line = (i > 0) & ~F.exists(F.slice(own, before, cut["first"] - before + 1), _ends_line)
            return F.size(F.filter(F.slice(own, cut["first"] + 1, cut["end"] - cut["first"] - 1), _ends_line)) + F.when(same_line, 0).otherwise(1)

        return F.aggregate(F.sequence(F.lit(0), F.size("_cuts") - 1), F.lit(0), lambda n, i: n + touched(i))

    # The words are bound to a variable, so that they are cut once for all ranges of a text.
    shortened = F.when(F.col("_cuts").isNull(), text).otherwise(F.transform(F.array(pieces(text)), kept)[0])
    removed = F.when(F.col("_cuts").isNull(), 0).otherwise(F.transform(F.array(pieces(text)), lines_cut)[0])
    docs = docs.drop("removed_lines")
    joined = docs.join(cuts.hint("merge"), F.col(f"`{id_column}`").eqNullSafe(F.col("_cut_id")) & (F.hash(text) == F.col("_cut_hash")), "left")
    columns = [shortened.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.coalesce(removed, F.lit(0)).alias("removed_lines"))
