"""Languages of whole texts and of the spans within them.

Each word is scored for every language by its character trigrams, among the languages that are
written in its script. The best path over a text's words pays a penalty for each change of
language, which yields labelled spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.llm.text_arrays import Texts, lowered, slices, trigram_buckets, word_spans

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
# First bytes of UTF-8 characters by script: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic,
# Indic and South-East Asian, kana and CJK symbols, Han, Hangul, and the rest.
SCRIPTS = (
    (0x00, 0xCC), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF),
    (0xE0, 0xE1), (0xE2, 0xE3), (0xE4, 0xE9), (0xEA, 0xED), (0xEE, 0xFF),
)
_SCRIPT = np.zeros(256, dtype=np.int64)
for _code, (_low, _high) in enumerate(SCRIPTS):
    _SCRIPT[_low : _high + 1] = _code
_LETTER = (np.arange(256) >= 128) | ((np.arange(256) | 32 >= 97) & (np.arange(256) | 32 <= 122) & (np.arange(256) >= 65))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams in words, and words by script, for each language of a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for first, last, texts in slices(batch.column("text")):
            texts = lowered(texts)
            names, row_lang = np.unique(np.array(batch.column("lang").slice(first, last - first).to_pylist()), return_inverse=True)
            letters = _LETTER[texts.data]
            starts, _, rows = word_spans(texts, letters)
            by_byte = np.repeat(row_lang, np.diff(texts.offsets))[letters] * BUCKETS + trigram_buckets(texts, BUCKET_BITS)[letters]
            by_word = np.repeat(row_lang, np.diff(rows)) * len(SCRIPTS) + _SCRIPT[texts.data[starts]]
            trigrams = np.bincount(by_byte, minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
            scripts = np.bincount(by_word, minlength=len(names) * len(SCRIPTS)).reshape(len(names), len(SCRIPTS))
            for i, name in enumerate(names.tolist()):
                totals[name] = totals.get(name, 0) + np.concatenate([trigrams[i], scripts[i]])
    for name, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"]
        )


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Counts the trigrams of all rows with a language.

    Returns the languages, the log chance of each trigram bucket in each language (buckets x
    languages) and which languages use each script (scripts x languages). The driver gets one
    number for each used bucket and language, however many rows there are.
    """
    rows = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    table = (
        rows.mapInArrow(_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    names, column = np.unique(np.array(table.column("lang").to_pylist(), dtype=str), return_inverse=True)
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    counts[table.column("bucket").to_numpy(), column] = table.column("n").to_numpy()
    trigrams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = scripts > 0.001 * scripts.sum(axis=0)
    used[~used.any(axis=1)] = True
    return names.tolist(), np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), used


def best_paths(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on its row's best path.

    ``scores`` is words x labels; row i has the words from ``rows[i]`` to ``rows[i + 1]``. A path's
    value is the sum of its words' scores, less ``penalty`` for each change of label. Ties go to the
    first label, and to no change. All rows advance together, one word at a time.
    """
    counts = np.diff(rows)
    order = np.argsort(-counts, kind="stable")
    first, lengths = rows[:-1][order], counts[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    came_from = np.zeros(scores.shape, dtype=np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    label = np.zeros(len(scores), dtype=np.int64)
    final = np.zeros(len(lengths), dtype=np.int64)
    value = np.zeros((len(lengths), scores.shape[1]))
    for t in range(longest):
        n = active[t]
        if n < len(value):
            final[n : len(value)] = value[n:].argmax(axis=1)
            value = value[:n]
        at = first[:n] + t
        if t:
            best = value.argmax(axis=1)
            changed = value[np.arange(n), best][:, None] - penalty
            came_from[at] = np.where(value >= changed, stay, best[:, None])
            value = np.maximum(value, changed)
        value = value + scores[at]
    final[: len(value)] = value.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        at = first[: active[t]] + t
        now = final[: active[t]]
        label[at] = now
        final[: active[t]] = came_from[at, now]
    return label


def word_scores(texts: Texts, starts: np.ndarray, ends: np.ndarray, log_chance: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Each word's score for each language; languages that don't use its script get a low one."""
    buckets = trigram_buckets(texts, BUCKET_BITS)
    scores = np.empty((len(starts), log_chance.shape[1]))
    for i in range(log_chance.shape[1]):
        sums = np.concatenate([[0.0], np.cumsum(log_chance[buckets, i], dtype=np.float64)])
        scores[:, i] = sums[ends] - sums[starts]
    return np.where(used[_SCRIPT[texts.data[starts]]], scores, scores.min(axis=1, keepdims=True, initial=0) - 1000)


def _labelled(
    names: list[str], log_chance: np.ndarray, used: np.ndarray, penalty: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(names, pa.string())
        for batch in batches:
            # Texts of like length share a slice, so few rows wait for a long one.
            lengths = pc.binary_length(batch.column("text")).fill_null(0)
            batch = batch.take(pc.sort_indices(lengths))
            for first, last, texts in slices(batch.column("text")):
                texts = lowered(texts)
                starts, ends, rows = word_spans(texts, _LETTER[texts.data])
                label = best_paths(word_scores(texts, starts, ends, log_chance, used), rows, penalty)
                owner = np.repeat(np.arange(last - first), np.diff(rows))
                weight = np.bincount(owner * len(names) + label, ends - starts, minlength=(last - first) * len(names))
                weight = weight.reshape(last - first, len(names))
                new = np.ones(len(label), dtype=bool)
                new[1:] = (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])
                begins = np.flatnonzero(new)
                sizes = np.diff(np.append(begins, len(label)))
                spans = pa.StructArray.from_arrays(
                    [
                        languages.take(pa.array(label[begins])),
                        pa.array((begins - rows[owner[begins]]).astype(np.int32)),
                        pa.array(sizes.astype(np.int32)),
                    ],
                    fields=list(span),
                )
                known = pa.array(weight.any(axis=1))
                columns = [
                    batch.column("doc_id").slice(first, last - first),
                    pc.if_else(known, languages.take(pa.array(weight.argmax(axis=1))), UNKNOWN),
                    pa.array(weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, rows).astype(np.int32)), spans),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])

    return run


def label_languages(
    docs: DataFrame,
    model: tuple[list[str], np.ndarray, np.ndarray],
    id_column: str = "doc_id",
    text_column: str = "text",
    penalty: float = 12.0,
) -> DataFrame:
    """Predicts the language of every text with a model from :func:`learn_languages`.

    Returns one row per input row: doc_id, lang_pred (the language of most letters), score (its
    share of the letters) and spans, an array of (lang, first_word, words). A text that is null or
    has no letter gets lang_pred ``und``, score 0 and no spans; so does every text if nothing was learnt.
    """
    names, log_chance, used = model
    readable = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    rows = docs.select(F.col(id_column).alias("doc_id"), readable.alias("text"))
    spans = "array<struct<lang:string,first_word:int,words:int>>"
    if not names:
        unknown = F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans")
        return rows.select("doc_id", *unknown)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _labelled(names, log_chance, used, penalty), f"doc_id {kind}, lang_pred string, score double, spans {spans}"
    )
