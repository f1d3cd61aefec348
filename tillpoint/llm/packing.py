"""Packing tokenised texts into training sequences of one length.

Each task keeps a fixed number of sequences open. A piece goes where it leaves
the least room; when it fits nowhere, the fullest sequence is closed and a new one
opened. What the tasks leave open is gathered in groups of tasks and packed again.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import durable
from tillpoint.llm.textbytes import text_slices

#: Tasks whose open sequences are packed again together.
TASKS_PER_MERGE = 64
#: Words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 500_000

_PIECES = "id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, `offset` long, open boolean"
_COLUMNS = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "open"]


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 2048,
    end_id: int = 1,
    open_sequences: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign the tokens of every text, closed by ``end_id``, to sequences.

    Only texts above ``length`` tokens are cut, into full sequences and a rest.
    ``tokenizer_path`` is a ``tokenizers`` JSON file whose normaliser drops white
    space between words. Returns one row per piece: the id, ``start`` and
    ``length`` within the text's ``doc_tokens`` tokens, ``ids_crc32`` of the ids as
    little-endian 32-bit numbers, and its place, ``sequence_id`` and ``offset``. A
    null or empty text is the single token ``end_id``; repeated rows are packed
    each by itself. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = _PIECES.format(docs.schema[id_column].dataType.simpleString())
    pieces = durable(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            _tokenise_and_pack(tokenizer, length, end_id, open_sequences), kind
        )
    )
    left = pieces.where("open").withColumn("task", F.shiftright("sequence_id", 32 + TASKS_PER_MERGE.bit_length() - 1))
    merged = left.groupBy("task").applyInArrow(_pack_again(length, open_sequences), kind)
    return pieces.where("not open").union(merged).drop("open").withColumnRenamed("id", id_column)


class OpenSequences:
    """A fixed number of sequences being filled."""

    def __init__(self, length: int, most: int, first_id: int) -> None:
        self.length, self.most, self.next_id = length, most, first_id
        self.room: list[tuple[int, int]] = []  # (tokens free, sequence), least first

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece and its offset there."""
        i = bisect_left(self.room, (size, -1))
        if i < len(self.room):
            free, sequence = self.room.pop(i)
        else:
            if len(self.room) == self.most:
                self.room.pop(0)  # the fullest
            free, sequence = self.length, self.next_id
            self.next_id += 1
        if free > size:
            insort(self.room, (free - size, sequence))
        return sequence, self.length - free


class WordTokenizer:
    """Ids of texts, encoding each different piece of a word once.

    Words are split at ASCII white space, where the tokenizer separates them too. One that
    splits words further into runs of letters, single digits and runs of other signs, in
    lower case, gets plain ASCII words in such pieces: far fewer of them differ.
    """

    _LETTER, _DIGIT, _SIGN, _ODD = 1, 2, 3, 4
    _KINDS = np.full(256, _ODD, np.uint8)
    _KINDS[33:127] = _SIGN
    _KINDS[48:58] = _DIGIT
    _KINDS[65:91] = _KINDS[97:123] = _LETTER
    _KINDS[[39, 124]] = _ODD  # an apostrophe may join letters, a bar may belong to a special token
    _KINDS[[9, 10, 11, 12, 13, 32]] = 0
    _LOWER = np.arange(256, dtype=np.uint8)
    _LOWER[65:91] += 32
    _PROBE = "Some (odd) words, No.1234-AB: a_b%c; d!!e ...f"

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._split = True
        self._forget()
        self._split = self.encode_text(self._PROBE) == self._tokenizer.encode(self._PROBE, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._bounds = array("I"), array("q", [0])

    def encode_text(self, text: str) -> list[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode(data, np.array([0, len(data)]))[0].tolist()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the bounds of each text's ids."""
        kinds = self._KINDS[data]
        place = np.flatnonzero(kinds)
        if not len(place):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        kinds, data = kinds[place], data[place]
        begins = np.append(True, np.diff(place) > 1)
        edges = np.searchsorted(place, offsets[1:-1])  # a text's edge is a word's edge
        begins[edges[edges < len(place)]] = True
        words = np.flatnonzero(begins)
        if self._split:
            whole = np.repeat(np.logical_or.reduceat(kinds == self._ODD, words), np.diff(np.append(words, len(place))))
            begins |= ~whole & ((kinds == self._DIGIT) | np.append(True, kinds[1:] != kinds[:-1]))
            data = np.where(whole, data, self._LOWER[data])
        starts = np.flatnonzero(begins)
        bounds = np.append(starts, len(place)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        flat, begin, sizes = self._lookup(coded.dictionary.to_pylist())
        piece = coded.indices.to_numpy()
        total = np.concatenate([[0], np.cumsum(sizes[piece])])
        out = flat[np.arange(total[-1]) + np.repeat(begin[piece] - total[:-1], sizes[piece])]
        return out, total[np.searchsorted(place[starts], offsets)]

    def _lookup(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All known ids, and where those of each piece begin and how many there are."""
        if len(self._known) > CACHED_WORDS:
            self._forget()
        plain, other = [], []
        for piece in pieces:
            if piece not in self._known:
                (plain if self._split and piece.isascii() and piece.isprintable() and "'" not in piece and "|" not in piece else other).append(piece)
        tokenize = self._tokenizer.model.tokenize  # plain pieces need no further steps
        for piece in plain:
            self._learn(piece, [token.id for token in tokenize(piece)])
        for piece, coded in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self._learn(piece, coded.ids)
        place = np.array([self._known[piece] for piece in pieces])
        bounds = np.array(self._bounds)
        return np.array(self._ids, np.uint32), bounds[place], bounds[place + 1] - bounds[place]

    def _learn(self, piece: str, ids: list[int]) -> None:
        self._known[piece] = len(self._known)
        self._ids.extend(ids)
        self._bounds.append(len(self._ids))


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """A worker process keeps the words it knows from one task to the next."""
    return WordTokenizer(definition)


def _tokenise_and_pack(tokenizer, length: int, end_id: int, open_sequences: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_tokenizer(tokenizer.value)
        task = TaskContext.get().partitionId()
        sequences = OpenSequences(length, open_sequences, task << 32)
        held: dict[int, list[tuple]] = {}
        kind = None
        for rows, data, offsets in text_slices(batches, "text"):
            ids, bounds = words.encode(data, offsets)
            names = rows.column(rows.schema.get_field_index("id"))
            kind, out = names.type, []
            for name, a, b in zip(names.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), length):
                    part = own[start : start + length]
                    sequence, offset = sequences.place(len(part))
                    held.setdefault(sequence, []).append((name, start, len(part), zlib.crc32(part.tobytes()), len(own), sequence, offset))
            still = {s for _, s in sequences.room}
            for sequence in [s for s in held if s not in still]:
                out += [(*piece, False) for piece in held.pop(sequence)]
            if out:
                yield _piece_batch(out, kind)
        if held:
            yield _piece_batch([(*piece, True) for own in held.values() for piece in own], kind)

    return run


def _piece_batch(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, *[pa.int64()] * 6, pa.bool_()]
    return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*pieces, strict=True), kinds, strict=True)], names=_COLUMNS)


def _pack_again(length: int, open_sequences: int):
    """Pack the open pieces of some tasks, longest first; their ids stay unique below zero."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("sequence_id", "ascending"), ("offset", "ascending")])
        sequences = OpenSequences(length, max(open_sequences, table.num_rows), 0)
        first = -1 - table.column("sequence_id")[0].as_py() // (TASKS_PER_MERGE << 32) * (TASKS_PER_MERGE << 32)
        places = [sequences.place(n) for n in table.column("length").to_pylist()]
        columns = {name: table.column(name) for name in _COLUMNS}
        columns["sequence_id"] = pa.array([first - s for s, _ in places], pa.int64())
        columns["offset"] = pa.array([o for _, o in places], pa.int64())
        return pa.table(columns)

    return run
