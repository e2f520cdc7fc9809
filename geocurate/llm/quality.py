"""Document quality from heuristic labellers, without hand labels.

Several cheap rules vote on each document. Expectation-maximisation weighs them by how they agree
over the whole corpus, and the resulting labels train a linear scorer on hashed features, which
then judges every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.llm.storage import schema_with
from geocurate.llm.text_arrays import WHITE_SPACE, Texts, slices, trigram_buckets, word_hashes, word_spans

POOR, GOOD, ABSTAIN = 0, 1, 2
# Each votes GOOD up to one share, POOR from a higher one on, and abstains between.
LABELLERS = ("symbols", "capitals", "repeated words", "exclamation marks", "words without letters", "long words")
BUCKET_BITS = 14
# The last bucket holds the share of words that repeat the word before them.
BUCKETS = (1 << BUCKET_BITS) + 1


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _bytes("#$%&*|<>{}[]\\^~=_+@")
_CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _bytes("abcdefghijklmnopqrstuvwxyz")
_WORDLIKE = _LETTER | (np.arange(256) >= 128) | _bytes("0123456789")


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeats(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends, first word of each row, and which words equal the one before."""
    starts, ends, rows = word_spans(texts, ~WHITE_SPACE[texts.data])
    hashes = word_hashes(texts, starts, ends)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[rows[:-1][np.diff(rows) > 0]] = False
    return starts, ends, rows, same


def votes(texts: Texts) -> np.ndarray:
    """One vote (POOR, GOOD or ABSTAIN) of each labeller on each row."""
    data, bounds = texts.data, texts.offsets
    starts, ends, rows, same = _repeats(texts)
    words = np.maximum(np.diff(rows), 1)
    visible = np.maximum(_per_row(~WHITE_SPACE[data], bounds), 1)
    letters = np.concatenate([[0], np.cumsum(_WORDLIKE[data])])
    measures = (
        (_per_row(_SYMBOL[data], bounds) / visible, 0.01, 0.04),
        (_per_row(_CAPITAL[data], bounds) / np.maximum(_per_row(_LETTER[data], bounds), 1), 0.2, 0.5),
        (_per_row(same, rows) / words, 0.05, 0.2),
        (_per_row(data == ord("!"), bounds) / words, 0.1, 0.5),
        (_per_row(letters[ends] == letters[starts], rows) / words, 0.05, 0.2),
        (visible / words, 12, 25),
    )
    found = np.full((len(texts), len(LABELLERS)), ABSTAIN, dtype=np.int64)
    for i, (share, good, poor) in enumerate(measures):
        found[share <= good, i] = GOOD
        found[share >= poor, i] = POOR
    found[np.diff(rows) == 0] = ABSTAIN
    return found


def label_model(patterns: np.ndarray, counts: np.ndarray, most_false: float = 0.001, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weighs labellers that contradict each other, without knowing any true label.

    ``patterns`` has a row of votes for each distinct pattern, ``counts`` how many documents have it.
    Expectation-maximisation estimates in turn the documents' labels, and how often each labeller casts each
    vote on poor and on good documents. At the start, a document is poor if any labeller finds it so.

    Returns the chance that documents with each pattern are good, and the shares of votes by
    side (POOR, GOOD), labeller and vote. ``most_false`` bounds the share of good documents that a labeller
    finds fault with, so a rare fault that only one labeller sees counts against the votes of all others.
    """
    cast = patterns[:, :, None] == np.arange(3)
    good = np.where((patterns == POOR).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([1 - good, good]) * counts
        shares = (np.einsum("sp,plv->slv", weights, cast) + 0.1) / (weights.sum(axis=1)[:, None, None] + 0.3)
        shares[GOOD, :, POOR] = np.minimum(shares[GOOD, :, POOR], most_false)
        odds = np.einsum("plv,lv->p", cast, np.log(shares[GOOD] / shares[POOR]))
        common = np.log((weights[GOOD].sum() + 1) / (weights[POOR].sum() + 1))
        good = 1 / (1 + np.exp(-np.clip(odds + common, -30, 30)))
    return good, shares


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram at each byte, and each row's share of repeated words."""
    _, _, rows, same = _repeats(texts)
    return trigram_buckets(texts, BUCKET_BITS), _per_row(same, rows) / np.maximum(np.diff(rows), 1)


def _vote_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, texts in slices(batch.column("text")):
            codes = votes(texts) @ 3 ** np.arange(len(LABELLERS))
            values, counts = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["code", "documents"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vote code and hashed features of training documents."""
    for batch in batches:
        for _, _, texts in slices(batch.column("text")):
            codes = votes(texts) @ 3 ** np.arange(len(LABELLERS))
            buckets, repeated = _features(texts)
            names, shares = [], []
            for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
                own, counts = np.unique(buckets[a:b], return_counts=True)
                names.append(np.append(own.astype(np.int32), np.int32(BUCKETS - 1)))
                shares.append(np.append(counts / max(b - a, 1), repeated[i]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes), pa.array(names, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                ["code", "buckets", "shares"],
            )


def fit_scorer(rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, labels: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Logistic regression on sparse rows with soft labels; the last weight is the bias."""
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(rows, weights[buckets] * shares, minlength=len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / max(len(labels), 1)
        slope = np.append(np.bincount(buckets, shares * error[rows], minlength=BUCKETS), error.sum())
        slope[:-1] += 1e-7 * weights[:-1]
        seen += slope**2
        weights -= slope / np.sqrt(seen)
    return weights


def _scores(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in slices(batch.column("text")):
                buckets, repeated = _features(texts)
                total = _per_row(weights[buckets], texts.offsets) / np.maximum(np.diff(texts.offsets), 1)
                score = 1 / (1 + np.exp(-np.clip(total + weights[-2] * repeated + weights[-1], -30, 30)))
                score[_per_row(~WHITE_SPACE[texts.data], texts.offsets) == 0] = 0
                columns = [batch.column(c).slice(first, last - first) for c in batch.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], [*batch.schema.names, "quality_score"])

    return run


def score_quality(docs: DataFrame, text_column: str = "text", training_rows: int = 3000) -> DataFrame:
    """Adds quality_score (0 to 1) to every row of ``docs``; a score of 0.5 or more means good.

    The votes of all documents are counted by pattern (3**6 at most), which is all that the label
    model needs. The scorer is then trained on about ``training_rows`` documents, chosen by a hash
    of the whole row, and applied to all. A text that is null or only white space scores 0. An
    input column of the same name as the score is replaced; all others stay as they are.
    """
    spark = docs.sparkSession
    docs = docs.drop("quality_score")
    texts = docs.select(F.col(text_column).alias("text"))
    found = texts.mapInArrow(_vote_codes, "code long, documents long").groupBy("code").agg(F.sum("documents")).collect()
    if not found:
        return docs.withColumn("quality_score", F.lit(None).cast("double"))
    codes, counts = (np.array(x, dtype=np.int64) for x in zip(*found))
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    label = dict(zip(codes.tolist(), label_model(patterns, counts.astype(float))[0].tolist()))

    share = min(1.0, training_rows / counts.sum())
    place = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map" not in kind]), F.lit(1 << 30))
    sample = docs.where(place < int(share * (1 << 30))).select(F.col(text_column).alias("text"))
    examples = sample.mapInArrow(_examples, "code long, buckets array<int>, shares array<float>").toArrow()
    buckets, shares = (examples.column(c).combine_chunks() for c in ("buckets", "shares"))
    rows = np.repeat(np.arange(len(examples)), np.diff(buckets.offsets.to_numpy()))
    good = np.array([label[c] for c in examples.column("code").to_pylist()])
    weights = fit_scorer(rows, buckets.flatten().to_numpy(), shares.flatten().to_numpy(), good)

    # The text goes to Python under its own name, beside every column it came with.
    wide = docs.withColumnsRenamed({c: f"own {c}" for c in docs.columns}).withColumnRenamed(f"own {text_column}", "text")
    scored = wide.mapInArrow(_scores(weights), schema_with(wide, "quality_score", "double"))
    return scored.withColumnsRenamed({"text": text_column, **{f"own {c}": c for c in docs.columns if c != text_column}})
