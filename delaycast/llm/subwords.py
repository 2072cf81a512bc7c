"""Hashed character n-grams of words, the features of the text classifiers.

A text's features are sums over its words, so a task scores each distinct word of a
slice once and adds the scores up for each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delaycast.llm.text import mix, split_words

#: Bytes of text whose n-grams are counted at once when a model is fitted.
FIT_BYTES = 1 << 20


def grams(words: pa.Array, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram of each word, and the word's number; a word's edges count as characters."""
    text = b" ".join([b"", *words.to_pylist(), b""]).decode(errors="replace")
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    edge = np.cumsum(codes == 0x20)
    bucket, word = [], []
    for size in sizes:
        count = len(codes) - size + 1
        if count <= 0:
            continue
        value = np.full(count, size, np.uint64)
        for k in range(size):
            value = value * np.uint64(0x100000001B3) + codes[k:k + count]
        inner = edge[max(size - 2, 0):][:count] == edge[:count] if size > 1 else codes[:count] != 0x20
        at = np.flatnonzero(inner & (edge[:count] <= len(words)))
        bucket.append((mix(value[at]) % np.uint64(buckets)).astype(np.int64))
        word.append(edge[at] - 1)
    return np.concatenate(bucket or [np.zeros(0, int)]), np.concatenate(word or [np.zeros(0, int)])


@dataclass
class Counted:
    """The distinct words of some texts, and how often each text has which."""

    words: pa.Array
    text: np.ndarray
    word: np.ndarray
    times: np.ndarray
    texts: int

    def add_up(self, scores: np.ndarray, once: bool = False) -> np.ndarray:
        """Sum of the words' scores (a row for each word) over each text; ``once`` takes a repeated word once."""
        times = np.ones(len(self.word)) if once else self.times
        columns = [np.bincount(self.text, scores[self.word, k] * times, self.texts) for k in range(scores.shape[1])]
        return np.stack(columns, 1)

    def table(self, feature: np.ndarray, word: np.ndarray, features: int, once: bool = False) -> np.ndarray:
        """How often each text has each feature, where the word numbered ``word[i]`` has ``feature[i]``."""
        order = np.argsort(word, kind="stable")
        ends = np.searchsorted(word[order], np.arange(len(self.words) + 1))
        size = np.diff(ends)[self.word]
        at = np.repeat(ends[self.word] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(self.text * features, size) + feature[order][at]
        times = None if once else np.repeat(self.times, size)
        return np.bincount(cell, times, self.texts * features).reshape(-1, features).astype(np.float32)


def count_words(texts: pa.Array) -> Counted:
    """Lower-cased words of each text; a null or blank text has none."""
    found = split_words(pc.utf8_lower(texts))
    _, first, word = np.unique(found.hashes(), return_index=True, return_inverse=True)
    pairs, times = np.unique(found.text_of * max(len(first), 1) + word, return_counts=True)
    return Counted(found.take(first), pairs // max(len(first), 1), pairs % max(len(first), 1), times, len(texts))
