"""Encoding texts as vocabulary pieces, and decoding them again.

An Aho-Corasick automaton over all pieces reads each word once. At every character it reports the
pieces that end there, the longest first, and each may improve the best score of that position.
"""

from __future__ import annotations

import gc
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocurate.llm.storage import schema_with

SPACE = "▁"
# Stands for a SPACE that the text itself holds, which no piece may match.
_NO_PIECE = "￿"
# How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
# What each piece costs besides its rarity, where a vocabulary has ranks for scores; it keeps words in few pieces.
PIECE_COST = 3.0
KNOWN_WORDS = 300_000
_NEVER = float("-inf")


class Pieces:
    """The pieces of a vocabulary file with their scores, and the automaton over them."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = [b""] * model.get_piece_size()
        self.byte_ids: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        scores = [0.0]
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        ranks = {i: -model.get_score(i) for i in normal}
        ranked = all(rank >= 0 and rank == int(rank) for rank in ranks.values())
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:-1], 16)])
            elif i in ranks:
                # A byte-pair vocabulary only ranks its pieces. How common they are falls about as one over the rank.
                score = -math.log(ranks[i] + 1) - PIECE_COST if ranked else -ranks[i]
                self.automaton.add_word(piece, (len(piece), score, i))
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
                scores.append(score)
        if len(self.byte_ids) != 256:
            raise ValueError(f"{path} has no piece for every byte, so unknown characters would be lost")
        self.automaton.make_automaton()
        self.as_array = pa.array(self.bytes_of, pa.large_binary())
        self.characters = frozenset(p for p in self.automaton.keys() if len(p) == 1)
        self.unknown = min(scores) - UNKNOWN_PENALTY
        # Words can be encoded one by one if no piece reaches from one into the next.
        words = re.compile(r" *[^ \n]+|\n+| +")
        apart = all(len(words.findall(p.replace(SPACE, " "))) == 1 for p in self.automaton.keys())
        self.words = words if apart else re.compile(r"(?s).+")
        self.known = _KnownWords(self.best_pieces)

    def best_pieces(self, word: str) -> tuple[int, ...]:
        """The pieces of the highest total score; of equal ones, those with the longest last piece.

        A character that is no piece may also become one piece for each of its bytes, at the score
        ``unknown``, which is below that of every piece.
        """
        marked, n = word.replace(SPACE, _NO_PIECE).replace(" ", SPACE), len(word)
        # Entry i is for the characters up to i; the last one, at -1, is for none.
        score: list[float] = [_NEVER] * n + [0.0]
        last_piece: list[tuple[int, float, int] | None] = [None] * n
        matches = self.automaton.iter(marked)
        if self.characters.issuperset(marked):
            for last, piece in matches:
                total = score[last - piece[0]] + piece[1]
                if total > score[last]:
                    score[last], last_piece[last] = total, piece
        else:
            ending: list[list[tuple[int, float, int]]] = [[] for _ in range(n)]
            for last, piece in matches:
                ending[last].append(piece)
            for last, pieces in enumerate(ending):
                for piece in pieces:
                    total = score[last - piece[0]] + piece[1]
                    if total > score[last]:
                        score[last], last_piece[last] = total, piece
                if marked[last] not in self.characters and score[last - 1] + self.unknown > score[last]:
                    score[last], last_piece[last] = score[last - 1] + self.unknown, None
        found: list[int] = []
        last = n - 1
        while last >= 0:
            piece = last_piece[last]
            if piece is None:
                found.extend(self.byte_ids[b] for b in reversed(word[last].encode()))
                last -= 1
            else:
                found.append(piece[2])
                last -= piece[0]
        return tuple(reversed(found))

    def encode(self, text: str) -> array:
        """Piece ids of a text, which gets a space in front as words inside it have."""
        return array("i", chain.from_iterable(map(self.known.__getitem__, self.words.findall(" " + text))))


class _KnownWords(dict):
    """Pieces of recent words; between KNOWN_WORDS and twice as many are kept."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.encode(word)
        if len(word) < 64:
            if len(self) >= KNOWN_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _lists(rows: list[array | None]) -> pa.Array:
    ends = np.cumsum([0, *(len(r) if r is not None else 0 for r in rows)])
    flat = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(r, np.int32) for r in rows if r)])
    missing = np.array([*(r is None for r in rows), False])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32), mask=missing), pa.array(flat))


def _added(
    path: str, source: str, target: str, convert: Callable[[Pieces, pa.Array], pa.Array]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                # The many known words hold no cycles, and looking for some takes a third of the time.
                gc.disable()
                try:
                    added = convert(pieces, part.column(source))
                finally:
                    gc.enable()
                yield pa.RecordBatch.from_arrays([*part.columns, added], [*part.schema.names, target])

    return run


def _encoded(pieces: Pieces, texts: pa.Array) -> pa.Array:
    return _lists([None if t is None else pieces.encode(t) for t in texts.to_pylist()])


def _decoded(pieces: Pieces, rows: pa.Array) -> pa.Array:
    bounds = rows.offsets.to_numpy()
    found = pieces.as_array.take(rows.values.slice(bounds[0], bounds[-1] - bounds[0]))
    # The bytes of all pieces lie side by side, so each row's text is one stretch of them, after the
    # space in front.
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds - bounds[0]]
    filled = np.diff(ends) > 0
    data = np.delete(np.frombuffer(data or b"", np.uint8)[: ends[-1]], ends[:-1][filled])
    ends = ends - np.concatenate([[0], np.cumsum(filled)])
    texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    texts = pc.if_else(rows.is_valid(), texts, None)
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        # Ids that no text was encoded to may end within a character.
        return pa.array([t if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def encode_pieces(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Adds the piece ids of each text to ``docs``, in place of a column of that name.

    ``vocabulary`` is a SentencePiece model file with scored pieces and a piece for every byte,
    readable on every executor. Each text gets the pieces of the highest total score. In a byte-pair vocabulary, whose scores are only
    ranks, these are estimated from the ranks: about four in five words then get the same pieces as by merging
    pairs, and texts take as many pieces within 1%. An empty text
    is one space; a null text has null ids.
    """
    docs = docs.drop(ids)
    return docs.mapInArrow(_added(vocabulary, text, ids, _encoded), schema_with(docs, ids, "array<int>"))


def decode_pieces(docs: DataFrame, vocabulary: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Adds the text of each array of piece ids, exactly as it was encoded; null ids give null."""
    docs = docs.drop(text)
    return docs.mapInArrow(_added(vocabulary, ids, text, _decoded), schema_with(docs, text, "string"))


def with_round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Adds piece_ids, n_pieces and round_trip (whether decoding gives the text again; true for null), in
    place of columns of these names."""
    again = "text of the pieces"
    both = decode_pieces(encode_pieces(docs.drop("n_pieces", "round_trip"), vocabulary, text), vocabulary, text=again)
    return both.withColumns(
        {"n_pieces": F.coalesce(F.size("piece_ids"), F.lit(0)), "round_trip": F.col(again).eqNullSafe(F.col(f"`{text}`"))}
    ).drop(again)
