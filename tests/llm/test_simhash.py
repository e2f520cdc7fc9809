"""SimHash groups against a direct comparison of all pairs."""

import random
import re

import pytest
import xxhash

from geocurate.llm import simhash
from geocurate.llm.simhash import simhash_groups


def direct_fingerprint(text, size):
    words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def direct_groups(prints):
    """The smallest index that each fingerprint reaches."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if label[j] < label[i] and bin(a ^ b).count("1") <= 2:
                    label[i], changed = label[j], True
    return label


def made_up_texts():
    """Invented texts: near copies with a few changed words, exact copies, and odd ones."""
    rng = random.Random(5)
    words = [f"Word{i}é" for i in range(400)]
    texts = []
    for _ in range(15):
        base = rng.choices(words, k=400)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", " \t\n", "one", "One", "one two", "one two", "x\x1cy z", texts[0].upper(), texts[1]]


@pytest.mark.parametrize("compared", [1, 200])
def test_groups_equal_a_comparison_of_all_pairs(spark, compared):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = sorted(simhash_groups(docs, shingle_words=3, compared=compared).collect())
    prints = [direct_fingerprint(t, 3) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == direct_groups(prints)
    assert len({r["component_id"] for r in rows}) < len(texts) - 30


@pytest.mark.parametrize("compared", [1, 3, 1000])
def test_links_of_close_fingerprints(spark, compared):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for base in list(prints):
        for _ in range(6):
            base ^= 1 << rng.randrange(64)
            prints.add(base)
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.close_pairs(spark.createDataFrame(rows, "class_id long, fingerprint long"), compared).collect()
    label = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == direct_groups(prints)


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(500))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "STRETCH", 10)
    assert simhash.fingerprint(text.encode()) == whole
    assert simhash.fingerprint(b"a long-enough-word") == simhash.fingerprint(b" a  long-enough-word ") != 0


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).count() == 0
    # Document 3 has two texts, which ties the groups of both together.
    rows = [(None, "a b c"), (5, "a b c"), (None, "d e f"), (3, "g h i"), (3, "j k l"), (1, "j k l"), (2, "g h i")]
    found = simhash_groups(spark.createDataFrame(rows, schema))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found.collect()) == [(0, 0), (0, 5), (1, 1), (2, 1), (3, 1), (3, 1), (5, 5)]
