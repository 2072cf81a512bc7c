"""Byte-level BPE tokenizer files, and the pieces of text their merges never cross.

The tokenizer splits a text at its added tokens, then into pieces: a contraction, or
letters, digits or other signs with one leading space, or white space.  Whole slices
of texts are split at once from the classes of their characters.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from delaycast.llm.text import text_bytes

SPACE, LETTER, NUMBER, OTHER = range(4)


_SPLITTER = ByteLevel(add_prefix_space=False)


@cache
def _class_of(char: str) -> int:
    """Class of a character by the tokenizer's own splitter, whose Unicode version may differ from Python's."""
    for kind, beside in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(_SPLITTER.pre_tokenize_str(beside + char)) == 1:
            return kind
    return SPACE


_ASCII = np.array([_class_of(chr(i)) if i < 128 else OTHER for i in range(256)], np.uint8)


def byte_alphabet() -> dict[str, int]:
    """The visible characters that stand for the 256 bytes in vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(1)
def _opened(source: str) -> ByteLevelTokenizer:
    """In a task, the tokenizer with the tables that earlier tasks of the process have built."""
    return ByteLevelTokenizer(source)


@dataclass
class ByteLevelTokenizer:
    """Vocabulary and merges of a ``tokenizers`` file with a byte-level BPE model.

    ``source`` is the file's JSON text, which is all that is sent to tasks.
    """

    source: str = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> ByteLevelTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self) -> tuple:
        return _opened, (self.source,)

    @property
    def _content(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def added(self) -> dict[bytes, int]:
        """Added tokens, which are found in a text before it is split."""
        return {x["content"].encode(): x["id"] for x in self._content.get("added_tokens", [])}

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """Bytes of each token by id."""
        alphabet = byte_alphabet()
        vocab = self._content["model"]["vocab"]
        out = [b""] * (max([*vocab.values(), *self.added.values()]) + 1)
        for token, number in vocab.items():
            if token.encode() not in self.added:
                out[number] = bytes(alphabet[c] for c in token)
        for token, number in self.added.items():
            out[number] = token
        return out

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of ids that merge, sorted, with the rank of each and the id that it becomes."""
        model = self._content["model"]
        vocab = model["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs] + [2**62], np.int64)
        order = np.argsort(keys)
        return keys[order], order, np.array([vocab[a + b] for a, b in pairs])

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        vocab = self._content["model"]["vocab"]
        return np.array([vocab[c] for c, _ in sorted(byte_alphabet().items(), key=lambda x: x[1])])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges where none applies."""
        keys, ranks, _ = self._merges
        wanted = left << 32 | right
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, ranks[at], len(keys))

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Ids of each piece, as lists: its pair that ranks first is merged until none is left."""
        none = len(self._merges[0])
        data, offsets = text_bytes(pieces)
        ids = self._byte_ids[data]
        word = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        for token, token_id in self.added.items():
            for i in np.flatnonzero(pc.equal(pieces, pa.scalar(token, pieces.type))):
                ids[offsets[i]] = token_id
                word[offsets[i] + 1:offsets[i + 1]] = -1
        ids, word = ids[word >= 0], word[word >= 0]
        rank = np.full(len(ids), none)
        together = np.flatnonzero(word[1:] == word[:-1])
        rank[together] = self._ranks(ids[together], ids[together + 1])
        done = []
        while len(ids):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(ids)))
            open_ = least < none
            done.append((word[~open_], ids[~open_]))
            word, ids, rank, least = (x[open_] for x in (word, ids, rank, least))
            merged = rank == least
            # of equal pairs that overlap, as in a run of one letter, every second one merges
            index = np.arange(len(ids))
            run = index - np.maximum.accumulate(np.where(merged, -1, index))
            merged &= run % 2 == 1
            at = np.flatnonzero(merged)
            ids[at] = self._merges[2][rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            changed = np.zeros(len(ids), bool)
            changed[at] = True
            word, ids, rank, changed = (x[keep] for x in (word, ids, rank, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            same = np.append(word[1:] == word[:-1], False)[at] if len(ids) else changed
            rank[at] = none
            at = at[same]
            rank[at] = self._ranks(ids[at], ids[at + 1])
        words = np.concatenate([x[0] for x in done]) if done else np.zeros(0, np.int64)
        values = np.concatenate([x[1] for x in done]) if done else words
        bounds = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(np.bincount(words, minlength=len(pieces)), out=bounds[1:])
        values = values[np.argsort(words, kind="stable")].astype(np.uint32)
        return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(values))


def _classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    out = _ASCII[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int64) & (0xFF >> (size + 1))
        for k in range(1, 4):
            more = size > k
            code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
        codes, where = np.unique(code, return_inverse=True)
        found = np.array([_class_of(chr(c)) for c in codes], np.uint8)[where]
        for k in range(4):
            more = size > k
            out[lead[more] + k] = found[more]
    return out


def begin_with_space(pieces: pa.Array) -> np.ndarray:
    """Which pieces are a plain space and then something else than white space."""
    data, offsets = text_bytes(pieces)
    second = np.minimum(offsets[:-1] + 1, max(len(data) - 1, 0))
    if not len(data):
        return np.zeros(len(pieces), bool)
    return (np.diff(offsets) > 1) & (data[second - 1] == 0x20) & (_classes(data)[second] != SPACE)


def split_pieces(texts: pa.Array, added: dict[bytes, int]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts as an Arrow binary array; text i has those from ``bounds[i]`` to ``bounds[i + 1]``."""
    data, offsets = text_bytes(texts)
    size = len(data)
    if not size:
        return pa.array([], pa.large_binary()), np.zeros(len(offsets), np.int64)
    first = np.zeros(size + 3, bool)  # bytes that begin a text, or what lies between added tokens
    first[offsets] = True
    first[size:] = True
    whole = []
    if added:
        for match in re.finditer(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))), data.tobytes()):
            if not first[match.start() + 1:match.end()].any():
                whole.append(match.span())
        for span in whole:
            first[list(span)] = True

    kind = _classes(data)
    space, plain = kind == SPACE, data == 0x20
    begins = first[:size].copy()
    inner = ~first[1:size]  # of the bytes from the second on: same text as the byte before
    changes = kind[1:] != kind[:-1]
    begins[1:] |= changes & inner & ~plain[:-1]
    # white space before another sign gives up its last character, which is a piece or the other sign's space
    last = np.flatnonzero(space[:-1] & ~space[1:] & inner)
    for _ in range(2):
        last -= (data[last] & 0xC0) == 0x80
    begins[last] = True

    quotes = np.flatnonzero(begins & (data == 0x27))
    ahead = np.concatenate([data, np.zeros(3, np.uint8)])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    short = np.isin(one, list(b"stmd")) & ~first[quotes + 1]
    long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    long &= ~first[quotes + 1] & ~first[np.minimum(quotes + 2, size)]
    begins[quotes[short | long] + 1] = False
    ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
    begins[ends[ends < size]] = True

    for start, end in whole:
        begins[start + 1:end] = False
    starts = np.flatnonzero(begins)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, size).astype(np.int64)), pa.py_buffer(data)]
    )
    return pieces, np.searchsorted(starts, offsets)
