"""Words of Arrow text columns as numpy arrays.

Tasks get their rows as Arrow batches.  ``text_slices`` cuts a batch into runs of
whole texts of a bounded size, so a task's memory does not depend on the batch, and
the functions here work on all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once in a task.
SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows whose texts have about ``size`` bytes; one longer text is a run of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each begins (and the last ends); null is empty."""
    texts = pc.fill_null(texts, b"" if "binary" in str(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Lower-cased (A-Z) words, split at ASCII white space, of a run of texts."""

    data: np.ndarray  # bytes of all texts, lower-cased
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]

    @property
    def text_of(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: equal for equal words anywhere."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers, inverse = _powers(len(self.data))
        values = _BYTE_VALUES[self.data]
        values *= powers[: len(self.data)]
        values[_SEPARATOR[self.data]] = 0
        sums = np.add.reduceat(values, self.starts) * inverse[self.starts]
        return mix(sums + (self.ends - self.starts).astype(np.uint64))

    def take(self, index: np.ndarray) -> pa.Array:
        """The words at ``index`` as an Arrow binary array."""
        edges = np.stack([self.starts, self.ends], 1).ravel()  # words, and between them what separates them
        pieces = pa.Array.from_buffers(
            pa.large_binary(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        )
        return pieces.take(pa.array(2 * index))


_cached_powers: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64 and of its inverse."""
    if not _cached_powers or len(_cached_powers[0][0]) < count:
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            out = np.full(max(count, SLICE_BYTES), base, np.uint64)
            out[0] = 1
            made.append(np.multiply.accumulate(out))
        _cached_powers[:] = [tuple(made)]
    return _cached_powers[0]


def byte_table(separators: dict[int, bytes]) -> np.ndarray:
    """What ``split_words`` reads each byte as: lower-cased, and all bytes of a value of ``separators`` as its key."""
    table = _LOWER.copy()
    for white_space, found in separators.items():
        table[list(found)] = white_space
    return table


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """From the hashes of words in order, that of each run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    out = words[:count]
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + words[k:k + count])
    return out


def split_words(texts: pa.Array, table: np.ndarray = _LOWER) -> Words:
    """Words of each text; a null or blank text has none.  ``table`` says what each byte is read as."""
    data, offsets = text_bytes(texts)
    data = table[data]
    inside = ~_SEPARATOR[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | first))
    ends = np.flatnonzero(before & (~after | first))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
