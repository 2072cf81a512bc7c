"""BPE encoding with a lexicon of frequent pieces, and decoding.

Most of a corpus consists of few distinct pieces of text.  The most frequent ones are
compiled into a minimal acyclic transducer: an automaton whose states are shared by
all pieces with the same rest.  The outputs on a piece's arcs add up to its number,
which leads to its ids.  Tasks memory-map the automaton; a piece that it does not
accept is merged exactly as the tokenizer does, so the lexicon's size changes only
the speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.byte_level import ByteLevelTokenizer, split_pieces
from delaycast.llm.shared import most_frequent, share_arrays, shared_array, write_once
from delaycast.llm.text import text_bytes, text_slices

#: Frequent pieces that the transducer holds.
LEXICON_SIZE = 50_000


def piece_counts(texts: DataFrame, tokenizer: ByteLevelTokenizer, text: str = "text") -> DataFrame:
    """How often each piece occurs in all texts: ``piece`` binary, ``n`` long."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            found = split_pieces(part.column(text), tokenizer.added)[0].value_counts()
            yield pa.record_batch([found.field(0).cast(pa.binary()), found.field(1)], ["piece", "n"])

    return texts.select(text).mapInArrow(count, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def compile_transducer(pieces: list[bytes]) -> dict[str, np.ndarray]:
    """Arrays of the minimal automaton that accepts exactly the sorted ``pieces``.

    ``arcs`` holds ``state * 256 + byte`` in order, ``targets`` and ``outputs`` where
    each arc leads and what it adds, ``final`` the accepting states and ``root`` the
    first state.  The outputs on the way of piece i add up to i.
    """
    states: dict[tuple, int] = {}
    size: list[int] = []  # pieces that each state accepts

    def close(node: list) -> int:
        key = (node[0], *node[1])
        if key not in states:
            states[key] = len(size)
            size.append(node[0] + sum(size[target] for _, target in node[1]))
        return states[key]

    path, before = [[False, []]], b""
    for piece in [*pieces, b""]:
        common = 0
        while common < min(len(piece), len(before)) and piece[common] == before[common]:
            common += 1
        while len(path) > common + 1:
            done = close(path.pop())
            path[-1][1].append((before[len(path) - 1], done))
        path.extend([False, []] for _ in piece[common:])
        path[-1][0] = path[-1][0] or bool(piece)
        before = piece
    root = close(path[0])
    arcs = []
    for key, state in states.items():
        output = int(key[0])
        for byte, target in key[1:]:
            arcs.append((state << 8 | byte, target, output))
            output += size[target]
    table = np.array(sorted(arcs) + [(2**62, 0, 0)], np.int64)
    final = np.array([key[0] for key in states], bool)
    return {"arcs": table[:, 0], "targets": table[:, 1], "outputs": table[:, 2], "final": final, "root": np.array([root])}


def look_up(automaton: dict[str, np.ndarray], pieces: pa.Array) -> np.ndarray:
    """Number of each piece in the automaton; -1 where it is not accepted."""
    data, offsets = text_bytes(pieces)
    size = np.diff(offsets)
    number = np.zeros(len(size), np.int64)
    state = np.full(len(size), automaton["root"][0])
    on = np.flatnonzero(size >= 0)
    step = 0
    while len(on := on[size[on] > step]):
        wanted = state[on] << 8 | data[offsets[on] + step]
        at = np.searchsorted(automaton["arcs"], wanted)
        known = automaton["arcs"][at] == wanted
        state[on[~known]] = -1
        on, at = on[known], at[known]
        state[on] = automaton["targets"][at]
        number[on] += automaton["outputs"][at]
        step += 1
    return np.where((state >= 0) & automaton["final"][state], number, -1)


@dataclass
class Lexicon:
    """A transducer of frequent pieces with their ids, shared with all tasks under ``name``."""

    tokenizer: ByteLevelTokenizer
    name: str

    @classmethod
    def build(cls, spark: SparkSession, tokenizer: ByteLevelTokenizer, counts: DataFrame, size: int = LEXICON_SIZE) -> Lexicon:
        """Compile the most frequent pieces, up to ``size`` of them, of which none is long."""
        short = write_once(counts.filter((F.length("piece") > 0) & (F.length("piece") <= 64)), "pieces")
        top = most_frequent(short, size)
        pieces = pa.array(sorted(bytes(x.piece) for x in top.select("piece").toLocalIterator()), pa.large_binary())
        ids = tokenizer.merge(pieces)
        name = share_arrays(spark, **compile_transducer(pieces.to_pylist()), ids=ids.values.to_numpy(), bounds=ids.offsets.to_numpy())
        return cls(tokenizer, name)

    def open(self) -> None:
        """Memory-map the arrays, once a process."""
        if not hasattr(self, "_arrays"):
            self._arrays = {k: shared_array(self.name, k) for k in ("arcs", "targets", "outputs", "final", "root")}
            self._ids = pa.LargeListArray.from_arrays(
                pa.array(shared_array(self.name, "bounds")), pa.array(shared_array(self.name, "ids"))
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's begin (and the last's end)."""
        self.open()
        pieces, bounds = split_pieces(texts, self.tokenizer.added)
        if not len(pieces):
            return np.zeros(0, np.uint32), bounds
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        number = look_up(self._arrays, distinct)
        unseen = np.flatnonzero(number < 0)
        number[unseen] = len(self._ids) + np.arange(len(unseen))
        merged = self.tokenizer.merge(distinct.take(pa.array(unseen)))
        ids = pa.concat_arrays([self._ids, merged]).take(pa.array(number))
        ends = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(np.diff(ids.offsets.to_numpy())[coded.indices.to_numpy()], out=ends[1:])
        return ids.take(coded.indices).flatten().to_numpy(), ends[bounds]


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of 32-bit ids as binary values of four little-endian bytes an id."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(values.astype("<u4"))]
    ).cast(pa.binary())


def encode_texts(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of each whole text: ``key`` and ``ids``, four little-endian bytes an id.

    A null or empty text has no ids.  Rows are independent: repeated keys stay
    repeated, and other columns play no part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield pa.record_batch([part.column(key), as_binary(*lexicon.encode(part.column(text)))], [key, "ids"])

    rows = docs.select(key, text)
    return rows.mapInArrow(encode, rows.select(key, F.lit(b"").alias("ids")).schema)


def decode_ids(coded: DataFrame, tokenizer: ByteLevelTokenizer, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text of each row's ids: ``key``, ``ids`` and ``decoded``.

    No or null ids give an empty text; bytes that are not UTF-8 become U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(tokenizer.token_bytes, pa.large_binary())
        for part in text_slices(batches, ids):
            data, offsets = text_bytes(part.column(ids))
            found = tokens.take(pa.array(np.frombuffer(data, "<u4")))
            ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[offsets // 4]
            texts = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends), found.buffers()[2]])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([x.decode(errors="replace") for x in texts.to_pylist()])
            yield pa.record_batch([part.column(key), part.column(ids), texts], [key, ids, "decoded"])

    rows = coded.select(key, ids)
    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit("")).schema)
