"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the hash of each of its beginnings, a polynomial of the
code points modulo two primes.  Two entries give the hash of any span, so spans are
compared without reading them, and a binary search finds how far two texts agree.  A
fingerprint is the hash of the whole text with the smallest hashes of its windows, by
which two fingerprints show how much their texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.shared import with_scores
from delaycast.llm.text import mix, text_slices

#: Code points of a window, and windows that a fingerprint holds.
WINDOW, HELD = 24, 64
_PRIMES = np.array([[2**31 - 1], [2**31 - 19]], np.uint64)
_BASES = (1_103_515_245, 747_796_405)

_powers: list[np.ndarray] = []


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` of the bases modulo their primes, and of their inverses."""
    if not _powers or _powers[0].shape[1] <= size:
        made = []
        for bases in (_BASES, [pow(b, -1, int(p)) for b, p in zip(_BASES, _PRIMES[:, 0])]):
            out = np.ones((2, 1), np.uint64)
            while out.shape[1] <= size:
                last = out[:, -1:] * np.array(bases, np.uint64)[:, None] % _PRIMES
                out = np.hstack([out, out * last % _PRIMES])
            made.append(out)
        _powers[:] = made
    return _powers[0], _powers[1]


class PrefixHash:
    """Prefix array of one text."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = np.zeros((2, len(codes) + 1), np.uint64)
        np.cumsum(codes * _power(self.size)[0][:, : self.size] % _PRIMES, axis=1, out=self.sums[:, 1:])
        self.sums %= _PRIMES

    def spans(self, start: np.ndarray | int, length: int) -> np.ndarray:
        """62-bit hash of the spans of ``length`` code points from each ``start``: equal for equal spans of any text."""
        start = np.atleast_1d(start)
        value = (self.sums[:, start + length] + _PRIMES - self.sums[:, start]) % _PRIMES
        value = value * _power(self.size)[1][:, start] % _PRIMES
        return value[0] << np.uint64(31) | value[1]

    def common(self, other: PrefixHash, start: int = 0, other_start: int = 0) -> int:
        """Length of the longest common extension: how far two texts agree from these places on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.spans(start, middle)[0] == other.spans(other_start, middle)[0]
            low, high = (middle, high) if same else (low, middle - 1)
        return low

    def fingerprint(self) -> str:
        """Length, hash of the text, and its smallest window hashes in order; a shorter text is one window."""
        window = min(WINDOW, self.size)
        held = np.zeros(0, np.uint64)
        if window:
            values = mix(self.spans(np.arange(self.size - window + 1), window))
            few = values[values <= np.uint64(min(2**64 - 1, 8 * HELD * 2**64 // len(values)))]
            held = np.unique(few)[:HELD]
            if len(held) < HELD:
                held = np.unique(values)[:HELD]
        whole = int(self.spans(0, self.size)[0])
        return ".".join([f"{self.size:x}", f"{whole:016x}", *(f"{int(x) >> 32:08x}" for x in held)])


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """The rows with the fingerprint of each whole text; a null text has that of an empty one."""

    def prints(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([PrefixHash(x or "").fingerprint() for x in texts.to_pylist()], pa.string())]

    return with_scores(docs, text, prints, {name: ""}, keep)


def compare_with(docs: DataFrame, other: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The rows with ``other_fingerprint`` and ``common_start``, the code points before the first difference of two texts."""
    keep = docs.columns if keep is None else keep

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            prints, starts = [], []
            for a, b in zip(part.column(text).to_pylist(), part.column(other).to_pylist()):
                mine, theirs = PrefixHash(a or ""), PrefixHash(b or "")
                prints.append(theirs.fingerprint())
                starts.append(mine.common(theirs))
            columns = [*(part.column(x) for x in keep), pa.array(prints, pa.string()), pa.array(starts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "other_fingerprint", "common_start"])

    schema = docs.select(*keep).withColumns({"other_fingerprint": F.lit(""), "common_start": F.lit(0).cast("long")}).schema
    return docs.select(*dict.fromkeys([*keep, text, other])).mapInArrow(compare, schema)


def likeness(a: str, b: str) -> Column:
    """Share of common windows of two texts, estimated from the columns with their fingerprints (0 to 1)."""
    held = [F.slice(F.split(x, r"\."), 3, HELD) for x in (a, b)]
    least = F.slice(F.array_sort(F.array_union(*held)), 1, HELD)
    common = F.size(F.array_intersect(F.array_intersect(*held), least))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.coalesce(F.try_divide(common, F.size(least)), F.lit(0.0)))
