"""A minimal perfect hash of 64-bit keys: n keys get the numbers 0 to n - 1.

Each key hashes to a bit of the first level.  Keys that meet there go on to the next
level, and so on; a key's number is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from delaycast.llm.text import mix

#: Bits a key on each level.
ROOM = 2


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 further bits of each key, by which a lookup knows a stranger."""
    return (mix(mix(keys.astype(np.uint64))) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Levels for distinct ``keys``: set bits in 64-bit words, counts before each word, and where levels begin."""
    words, begins = [], [0]
    left = keys
    while len(left):
        size = -(-ROOM * len(left) // 64) * 64
        bit = _bit(left, len(words), size)
        alone = np.bincount(bit, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        begins.append(begins[-1] + size)
        left = left[~alone[bit]]
    bits = np.concatenate(words) if words else np.zeros(0, "<u8")
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    return {"bits": bits, "before": before, "begins": np.array(begins)}


def number(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Number of each key; of a stranger, any number or -1."""
    out = np.full(len(keys), -1, np.int64)
    left = np.arange(len(keys))
    for level, (begin, end) in enumerate(zip(index["begins"], index["begins"][1:])):
        at = begin + _bit(keys[left], level, end - begin)
        word, mask = index["bits"][at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
        hit = word & mask != 0
        out[left[hit]] = (index["before"][at >> 6] + np.bitwise_count(word & (mask - np.uint64(1))))[hit]
        left = left[~hit]
    return out
