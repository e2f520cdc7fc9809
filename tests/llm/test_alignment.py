"""Tokenizer alignment against a direct version with both vocabularies' own libraries."""

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geocurate.llm import alignment
from geocurate.llm.alignment import align_tokenizers, shared_ends

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def direct_groups(texts):
    """Groups of (a ids, b ids) per text, from the tokens' own bytes."""
    bytewise = Tokenizer.from_file(BYTES)
    bytewise.encode_special_tokens = True
    piecewise = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = []
    for text in texts:
        groups = []
        if text:
            spaced = " " + text
            # A byte-level token has one character for each byte.
            a = [(i, len(bytewise.id_to_token(i))) for i in bytewise.encode(spaced, add_special_tokens=False).ids]
            b = []
            for i in piecewise.encode(text):
                piece = piecewise.id_to_piece(i)
                b.append((i, bytes([int(piece[3:-1], 16)]) if piecewise.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(p for _, p in b) == spaced.encode():
                b = [(i, len(p)) for i, p in b]
                at_a = at_b = 0
                own_a, own_b = [], []
                while a or b:
                    if at_a <= at_b:
                        i, n = a.pop(0)
                        at_a, own_a = at_a + n, [*own_a, i]
                    else:
                        i, n = b.pop(0)
                        at_b, own_b = at_b + n, [*own_b, i]
                    if at_a == at_b:
                        groups.append((own_a, own_b))
                        own_a, own_b = [], []
        found.append(groups)
    return found


def made_up_texts():
    """Invented texts, some of them odd."""
    return [
        "The alignment of tokenizers, word by word.",
        "Überraschung! Ça alors… naïve café 12345",
        None,
        "",
        " ",
        "a <|endoftext|> b <s> </s>",
        "has ▁ in it",
        "漢字と仮名 🙂🙂 é\n\n\n\tx",
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20,
        "The alignment of tokenizers, word by word.",
        "the alignment of words",
    ]


@pytest.mark.parametrize("limits", [(1 << 16, 1 << 21, 500_000), (3, 2, 5)])
def test_alignment_equals_a_direct_one(spark, monkeypatch, limits):
    monkeypatch.setattr(alignment, "BROADCAST_ROWS", limits[2])
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    rows, pairs = align_tokenizers(docs, BYTES, PIECES)
    groups = direct_groups(texts)
    held = collections.Counter(p for own in groups for p in {(a, b) for left, right in own for a in left for b in right})
    highest = collections.Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for row, own in zip(sorted(rows.collect()), groups, strict=True):
        links = [(a, b) for left, right in own for a in left for b in right]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        assert row.asDict() == {
            "doc_id": row["doc_id"],
            "n_a": sum(len(left) for left, _ in own),
            "n_b": sum(len(right) for _, right in own),
            "n_groups": len(own),
            "n_links": len(links),
            "n_best": sum(held[p] == highest[p[0]] for p in links),
            "count_sum": sum(held[p] for p in links),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if own else "",
        }
    assert {(r["a_id"], r["b_id"]): (r["n_documents"], r["best"]) for r in pairs.collect()} == {p: (n, n == highest[p[0]]) for p, n in held.items()}


def test_no_documents(spark):
    rows, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES)
    assert rows.isEmpty() and pairs.isEmpty()


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_of_a_merge_find_all_shared_ends(a, b, piece):
    a, b = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    ends_a, ends_b = shared_ends(a, b, piece)
    shared = np.intersect1d(a, b)
    assert a[ends_a - 1].tolist() == b[ends_b - 1].tolist() == shared.tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.lists(st.integers(0, 3), min_size=1, max_size=5)), max_size=8), st.integers(1, 40))
def test_pairs_of_long_groups_are_counted(groups, expanded):
    a, b = (np.array([i for g in groups for i in g[side]], np.int64) for side in (0, 1))
    ends_a, ends_b = (np.cumsum([len(g[side]) for g in groups], dtype=np.int64) for side in (0, 1))
    kept, alignment.EXPANDED = alignment.EXPANDED, expanded
    try:
        pairs, times = alignment.linked_pairs(a, b, ends_a, ends_b)
    finally:
        alignment.EXPANDED = kept
    expected = collections.Counter((x << alignment.PAIR_BITS) | y for left, right in groups for x in left for y in right)
    assert dict(zip(pairs.tolist(), times.tolist())) == dict(expected)
