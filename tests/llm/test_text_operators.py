"""Text operators against plain-Python versions, on the tables and on odd rows made up here."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from geocurate.llm.components import connected_components
from geocurate.llm.decontamination import find_contamination
from geocurate.llm.line_dedup import CHOICES, PASSAGE_WORDS, RUN_WORDS, remove_repeated_lines
from geocurate.llm.near_duplicates import near_duplicates
from geocurate.llm.storage import stored
from geocurate.llm.text_arrays import shingle_hashes, slices
from tests.conftest import tables

# Made-up texts at the edges: null, empty, blank, short, repeated words, non-ASCII, a long word.
ODD_TEXTS = [None, "", "   \n\t", "one", "One", "one two", "ONE two", "a b c", "É à ß ü", "x" * 5000, "la " * 3000, "a\x00b c d", "    x"]


def spans_of_smallest(links, ids):
    """The smallest id reachable from each, by repeated passes."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def near_copies(seed):
    """Made-up families of texts that differ from each other in a few words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = []
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 30, 90, 200]))]
        for _ in range(rng.choice([1, 2, 12, 40])):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 4, 5])):
                place = rng.randrange(len(own))
                own[place : place + 1] = rng.choice([[], ["The"], [rng.choice(vocabulary)]])
            texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    texts = near_copies(size) + ODD_TEXTS + ODD_TEXTS
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tile string")
    sets = {i: shingles(t, size) for i, t, _ in rows}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = spans_of_smallest(links, sets)
    found = near_duplicates(docs, shingle_words=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()
    }
    assert len(found) == len(rows)


def test_many_short_near_copies_are_compared_in_small_groups(spark, monkeypatch):
    # Made-up copies that differ in their last word only, so all of them meet in one group.
    texts = [" ".join(f"w{j}" for j in range(30)) + f" end{i}" for i in range(3000)]
    tiles = []

    def watched(df, name):
        table = stored(df, name)
        tiles.extend([table] if name == "tiles" else [])
        return table

    monkeypatch.setattr("geocurate.llm.near_duplicates.stored", watched)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.component_id, r.kept) for r in found if r.doc_id} == {(0, False)}
    assert tiles[0].groupBy("tile").count().agg(F.max("count")).first()[0] < 2500


def test_near_duplicates_of_nothing_and_without_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "c")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id, r.kept) for r in rows if r.component_id == 3) == [(False, 3, True), (True, 3, False)]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 5000), 600)
    links = list(zip(nodes[:200], nodes[1:200])) + [(nodes[300], n) for n in nodes[301:400]]
    links += [(a, a) for a in nodes[:3]] + [(rng.choice(nodes[400:]), rng.choice(nodes[400:])) for _ in range(120)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    expected = spans_of_smallest(links, {n for link in links for n in link})
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {n: found.get(n, n) for n in linked} == {n: expected[n] for n in linked}


def test_shingle_hashes_are_equal_just_where_shingles_are():
    import pyarrow as pa

    texts = near_copies(1)[:60] + ODD_TEXTS
    known = {}
    for first, last, part in slices(pa.array(texts, pa.string())):
        hashes, rows = shingle_hashes(part, 3)
        for i in range(first, last):
            words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(texts[i] or ""))
            own = [tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
            got = hashes[rows[i - first] : rows[i - first + 1]].tolist()
            assert len(got) == len(own)
            for shingle, value in zip(own, got):
                assert known.setdefault(shingle, value) == value
    assert len(set(known.values())) == len(known)


def contaminated_rows(docs, items, window):
    """Plain-Python counts of hit words and items for each document."""
    def cut(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t or ""))

    windows = {}
    for item, text in items:
        words = cut(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    sizes, result = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, named = cut(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    named |= found
        named = sorted(str(n) for n in named if n is not None)
        result.append((doc, len(words), len(hit), named, bool(hit)))
    return sorted(result, key=repr)


def test_contamination_matches_direct_search(spark):
    folder = tables("sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    # Made-up items: short ones, one that repeats another, one without an id, one without words.
    extra = [(900, "the of"), (901, "Étude ÉTUDE"), (10, items[3][1]), (None, items[5][1]), (902, "..."), (903, None), (904, "la la la la la la")]
    odd = list(enumerate(ODD_TEXTS, 10**6)) + [(None, items[2][1].upper()), (5, docs[7][1]), (5, docs[7][1])]
    odd += [(2 * 10**6, "x " + items[4][1].replace(" ", "-!- ") + " the of the of"), (2 * 10**6 + 1, "étude étude Étude ÉTUDE étude")]
    for chosen in (items, items + extra):
        found = find_contamination(
            spark.createDataFrame(docs + odd, "doc_id long, text string"), spark.createDataFrame(chosen, "item_id long, text string")
        )
        got = sorted(((r.doc_id, r.n_words, r.n_hit, list(r.item_ids), r.contaminated) for r in found.collect()), key=repr)
        assert got == contaminated_rows(docs + odd, chosen, 10)


def test_contamination_finds_capital_sigma_at_the_end_of_a_word(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ.Α ΟΔΟΣ.Β")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "ΟΔΟΣ Α ΟΔΟΣ Β")], "item_id long, text string")
    assert [(r.n_words, r.n_hit, list(r.item_ids)) for r in find_contamination(docs, items).collect()] == [(4, 4, ["7"])]


def test_contamination_by_an_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in find_contamination(docs, none).collect()) == [(1, 2, 0, False), (2, 0, 0, False)]


def without_repeats(rows, word_hash):
    """Plain-Python removal of later windows; rows are (id, text) with distinct ids."""
    seen, result = set(), {}
    for i, text in sorted(rows):
        lines = re.split(r"(?<=\n)|(?<=[.!?] )", text or "")
        starts, words, gone = [0], [], set()
        for line in lines:
            words += re.split(r"(?<=[ \t\r])(?=[^ \t\r\n])", line)
            starts.append(len(words))
        bare = [w.strip(" \t\r\n") for w in words]
        windows = [(starts[p], starts[p + 3], tuple(x.strip(" \t\r\n") for x in lines[p : p + 3])) for p in range(len(lines) - 2)]
        order = [word_hash[w] >> 32 for w in bare]
        chosen = {min(range(p, p + CHOICES), key=order.__getitem__) for p in range(len(words) - PASSAGE_WORDS + 1)}
        windows += [(p, p + RUN_WORDS, ("run", *bare[p : p + RUN_WORDS])) for p in chosen if any(bare[p : p + RUN_WORDS])]
        for first, end, window in sorted(windows):
            if any(window):
                gone.update(range(first, end) if window in seen else [])
                seen.add(window)
        touched = sum(any(p in gone for p in range(a, b)) for a, b in zip(starts, starts[1:]))
        result[i] = (None if text is None else "".join(w for p, w in enumerate(words) if p not in gone), touched)
    return result


def word_hashes(spark, texts):
    words = {w for t in texts for w in re.split(r"[ \t\r\n]+", t or "")} | {""}
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    return {r[0]: r[1] for r in frame.select("word", F.xxhash64("word")).collect()}


def test_repeated_lines_match_direct_removal(spark):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "text").collect()]
    lines = [f"This made-up line number {i} is long enough to count.\n" for i in range(9)]
    docs += [(10**6, "".join(lines)), (10**6 + 1, "Own start.\n" + "".join(lines[2:7]) + "Own end."), (10**6 + 2, lines[0] * 12)]
    docs += list(enumerate(ODD_TEXTS, 2 * 10**6))
    frame = spark.createDataFrame([(*d, "kept", 1) for d in docs], "doc_id long, text string, _cuts_ string, removed_lines int")
    found = remove_repeated_lines(frame).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == without_repeats(docs, word_hashes(spark, [t for _, t in docs]))
    assert len(found) == len(docs)
    assert sum(r.removed_lines for r in found) > 10


def test_a_footer_of_short_lines_stays_once(spark):
    # Made-up pages that share a menu of a few letters a line; blank lines alone are no passage.
    menu = "Home\nHelp\nTop\n"
    rows = [(i, f"Page {i} has its own text\n\n\n\n{i} ends here\n{menu}{i}") for i in range(20)]
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (t.replace(menu, "") if i else t, 3 if i else 0) for i, t in rows}


def test_a_passage_within_one_sentence_is_found_anywhere(spark):
    # Made-up texts without a sentence end; the shared words stand at another place in each.
    rng = random.Random(3)
    passage = " ".join(f"w{rng.randrange(900)}" for _ in range(PASSAGE_WORDS))
    rows = [(i, " ".join([f"a{i}x{j}" for j in range(i)] + [passage] + [f"b{i}x{j}" for j in range(40)])) for i in range(60)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.removed_lines} == set(range(1, 60))
    assert all(len(r.text.split()) <= r.doc_id + 40 + PASSAGE_WORDS - RUN_WORDS for r in found if r.doc_id)


def test_repeated_rows_are_one_document(spark):
    text = "".join(f"Made-up line {i} of a text that comes twice.\n" for i in range(5))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, text)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # A missing id counts as the first.
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, text), (0, text), (1, ""), (1, ""), (2, "")]
