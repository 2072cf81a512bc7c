"""Language-model scores from a probabilistic suffix tree.

A word is predicted from the words before it in its text.  A context is kept in the tree
if its counts diverge enough from what its longest kept shorter context predicts.  Kept
distributions are smoothed with that shorter context's, and a word is scored in its
longest kept context.

Without any context, a word has its own count, smoothed with what its letters predict, so
known words get about their own frequency, and new ones that of their parts.  The letters
(UTF-8 bytes) have a tree of their own: each is predicted from those before it in the
word, from the space before the word to the space after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.config import new_work_dir
from delaycast.llm.shared import most_frequent, write_once
from delaycast.llm.text import Words, mix, split_words, text_slices

#: Letters of the longest context, and the symbol that closes a text.
DEPTH, END = 6, 0x0A
#: Words of the longest context, and what stands for a text's start and end among the hashes of words.
WORDS, START, STOP = 2, 0, 1
#: Log likelihood that a context must gain over the shorter one to be kept.
GAIN = 4.0
#: Stands for "any letter not seen here" in the tree; no UTF-8 text has this byte.
UNSEEN = 0xFF
#: Frequent words whose counts each task holds; the others are joined.
HELD_WORDS = 1 << 20
#: Bytes of different words that a task gathers before it passes on their counts.
WORD_BYTES = 1 << 24
#: Added to probabilities that may be too small for a number.
_LEAST = 1e-300


@lru_cache(4)
def _columns(path: str, sort_by: str) -> dict[str, np.ndarray]:
    """In a task, the columns of a table in the shared folder, once a process."""
    files, folder = pafs.FileSystem.from_uri(path)
    table = ds.dataset(folder, filesystem=files, format="parquet").to_table()
    order = np.argsort(table.column(sort_by).to_numpy())
    columns = {x: table.column(x).to_numpy()[order] for x in table.column_names}
    del table
    pa.default_memory_pool().release_unused()
    return columns


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct value, in the values' order, and for each place the number of its value."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    row = np.empty(len(values), np.int64)
    row[order] = np.cumsum(new) - 1
    return order[new], row


def _contexts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of spaced words, the ``DEPTH`` letters before it as a number, and how many are of its word."""
    context = np.zeros(len(letters), np.int64)
    for k in range(1, DEPTH + 1):
        context[k:] |= letters[:-k].astype(np.int64) << 8 * (k - 1)
    spaces = np.where(letters == 0x20, np.arange(len(letters)), 0)
    last = np.maximum.accumulate(np.append(0, spaces[:-1]))
    return context, np.minimum(np.arange(len(letters)) - last, DEPTH)


def _state(context: np.ndarray, depth: int) -> np.ndarray:
    """Number of the context's last ``depth`` letters, with a place for the next letter."""
    return ((context & (1 << 8 * depth) - 1) << 3 | depth) << 8


def _spaced(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)


@dataclass
class SuffixTree:
    """A tree in the shared folder: ``state`` with its next letter, and ``value``, the log10 probability."""

    path: str

    def letters(self, letters: np.ndarray) -> np.ndarray:
        """In a task: log10 probability of each letter of spaced words; that of the first space is 0."""
        tree = _columns(self.path, "state")
        context, known = _contexts(letters)
        out, open_ = np.zeros(len(letters)), np.arange(1, len(letters))
        for depth in range(DEPTH, -1, -1):
            able = open_[known[open_] >= depth]
            state = _state(context[able], depth)
            at, found = _find(tree["state"], state | letters[able])
            out[able[found]] += tree["value"][at[found]]
            missed, state = able[~found], state[~found]
            at, kept = _find(tree["state"], state | UNSEEN)
            out[missed[kept]] += tree["value"][at[kept]]
            closed = np.zeros(len(letters), bool)
            closed[able[found]] = True
            open_ = open_[~closed[open_]]
        out[open_] -= np.log10(256)
        return out

    def words(self, words: list[bytes]) -> np.ndarray:
        """In a task: log10 probability of each word with the space after it."""
        if not words:
            return np.zeros(0)
        letters = _spaced(words)
        return np.add.reduceat(self.letters(letters), np.flatnonzero(letters == 0x20)[:-1] + 1)


def word_counts(rows: DataFrame, count: int) -> DataFrame:
    """Lower-cased (A-Z) words of all texts: ``hash``, ``word`` and ``n``, their number in ``trained`` ones.

    Words travel packed, in ``count`` groups by hash.
    """

    def packed(parts: list[tuple]) -> pa.RecordBatch:
        hashes, words, n = zip(*parts)
        hashes = np.concatenate(hashes)
        first, row = _distinct(hashes)
        group = hashes[first] % count
        order = np.argsort(group, kind="stable")
        own, starts = np.unique(group[order], return_index=True)
        edges = np.append(starts, len(order))
        words = pa.concat_arrays(words).take(pa.array(first[order]))
        words = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words), b" ")
        sizes, n = pc.binary_length(words), np.bincount(row, np.concatenate(n), len(first)).astype(np.int64)[order]
        words = [pa.compress(x.as_buffer(), "zstd", asbytes=True) for x in words]
        times = [_pack(n[a:b]) for a, b in zip(edges, edges[1:])]
        columns = [pa.array(own), pa.array(np.diff(edges)), pa.array(times, pa.binary()), sizes.cast(pa.int64()), pa.array(words, pa.binary())]
        return pa.record_batch(columns, ["group", "size", "n", "bytes", "words"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            trained = part.column("trained").to_numpy(zero_copy_only=False)[words.text_of]
            hashes = words.hashes().view(np.int64)
            first, row = _distinct(hashes)
            parts.append((hashes[first], words.take(first).cast(pa.binary()), np.bincount(row, trained, len(first))))
            size += parts[-1][1].nbytes
            if size >= WORD_BYTES:
                yield packed(parts)
                parts, size = [], 0
        if parts:
            yield packed(parts)

    def added(parts: pa.Table) -> pa.Table:
        n = np.concatenate([_unpack(x, 1, size)[0] for x, size in zip(parts["n"].to_pylist(), parts["size"].to_pylist())])
        texts = [pa.decompress(x, size, "zstd", asbytes=True) for x, size in zip(parts["words"].to_pylist(), parts["bytes"].to_pylist())]
        words = split_words(pa.array(texts, pa.large_binary()))
        hashes = words.hashes().view(np.int64)
        first, row = _distinct(hashes)
        n = np.bincount(row, n, len(first)).astype(np.int64)
        return pa.table([pa.array(hashes[first]), words.take(first).cast(pa.binary()), pa.array(n)], ["hash", "word", "n"])

    rows = rows.select("text", "trained").mapInArrow(counted, "group long, size long, n binary, bytes long, words binary")
    return rows.groupBy("group").applyInArrow(added, "hash long, word binary, n long")


def _letter_counts(words: DataFrame, texts: int) -> DataFrame:
    """How often each letter follows each context: ``depth``, ``state``, ``letter``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "word", 1 << 20):
            letters = _spaced(part.column("word").to_pylist())
            times = np.repeat(part.column("n").to_numpy(), np.diff(np.flatnonzero(letters == 0x20)))
            context, known = _contexts(letters)
            context, known, letter = context[1:], known[1:], letters[1:]
            for depth in range(DEPTH + 1):
                able = known >= depth
                value, where = np.unique(_state(context[able], depth) | letter[able], return_inverse=True)
                n = np.bincount(where, times[able], len(value)).astype(np.int64)
                yield pa.record_batch([pa.array(np.full(len(value), depth)), pa.array(value), pa.array(n)], ["depth", "next", "n"])

    rows = words.select("word", "n").mapInArrow(count, "depth long, next long, n long")
    ends = [(depth, int(_state(np.array([0x20]), depth)[0]) | END, texts) for depth in (0, 1)]
    rows = rows.union(words.sparkSession.createDataFrame(ends, rows.schema)).groupBy("depth", "next").agg(F.sum("n").alias("n"))
    letter = F.col("next").bitwiseAND(F.lit(0xFF))
    return rows.select("depth", F.col("next").bitwiseAND(F.lit(~0xFF)).alias("state"), letter.alias("letter"), "n").filter("n > 0")


def build_tree(words: DataFrame, texts: int) -> SuffixTree:
    """Grow the tree from ``word_counts`` of a number of texts, one letter of context at a time.

    A context is kept if its counts' divergence from the distribution of its longest kept
    shorter one, times their number, exceeds ``GAIN``.
    """
    counts = write_once(_letter_counts(words, texts), "suffix-tree")
    path = new_work_dir(words.sparkSession, "suffix-tree")
    before = None
    for depth in range(DEPTH + 1):
        rows = counts.filter(F.col("depth") == depth)
        if before is None:
            rows = rows.withColumn("shorter", F.lit(1 / 256))
        else:
            oldest = (1 << 8 * (depth - 1)) - 1
            parent = F.shiftleft(F.shiftright("state", 11).bitwiseAND(F.lit(oldest)), 11).bitwiseOR(F.lit(depth - 1 << 8))
            rows = rows.withColumn("parent", parent).join(before, ["parent", "letter"])
        gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("all") / F.col("shorter"))).alias("gain")
        sums = rows.groupBy("state").agg(F.sum("n").alias("all"), F.count("*").alias("letters"))
        rows, keep = rows.join(sums, "state"), F.lit(True)
        if depth:
            rows, keep = rows.join(rows.groupBy("state").agg(gain), "state"), F.col("gain") > GAIN
        seen = (F.col("n") + F.col("letters") * F.col("shorter")) / (F.col("all") + F.col("letters"))
        chance = F.when(keep, seen).otherwise(F.col("shorter")).alias("chance")
        rows = write_once(rows.select("state", "letter", "all", "letters", keep.alias("keep"), chance), "suffix-tree")
        kept = rows.filter("keep")
        unseen = kept.groupBy("state").agg((F.first("letters") / (F.first("all") + F.first("letters"))).alias("chance"))
        unseen = unseen.select("state", F.lit(UNSEEN).cast("long").alias("letter"), "chance")
        level = kept.select("state", "letter", "chance").union(unseen)
        level.select(F.col("state").bitwiseOR(F.col("letter")).alias("state"), F.log10("chance").alias("value")).write.mode("append").parquet(path)
        before = rows.select(F.col("state").alias("parent"), "letter", F.col("chance").alias("shorter"))
    return SuffixTree(path)


def spelt_words(words: DataFrame, tree: SuffixTree) -> DataFrame:
    """``hash`` and ``n`` of ``word_counts``, with ``spelt``, the log10 probability of the word's letters."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "word", 1 << 20):
            value = pa.array(tree.words(part.column("word").to_pylist()))
            yield pa.record_batch([part.column("hash"), part.column("n"), value], ["hash", "n", "spelt"])

    return write_once(words.mapInArrow(score, "hash long, n long, spelt double"), "words")


def held_words(words: DataFrame, end: DataFrame, most: int = HELD_WORDS) -> str:
    """Write the ``end`` and the ``spelt_words`` that occur most often, up to ``most`` of them; returns the path."""
    path = new_work_dir(words.sparkSession, "words")
    most_frequent(words, most).union(end).write.parquet(path)
    return path


#: A word and the words before it, the nearest first.
_GRAM = [f"w{k}" for k in range(WORDS + 1)]


def _in_context(rows: DataFrame, context: list[str]) -> DataFrame:
    """Add the ``chance`` of each row's word in its ``context``, from ``n`` and the ``shorter`` context's chance."""
    n = F.col("n")
    seen = rows.filter("n > 0").dropna(subset=context).groupBy(*context).agg(
        F.sum("n").alias("all"), F.count("*").alias("words"), F.sum(n * F.log(n / F.col("shorter"))).alias("gain")
    )
    kept = seen.filter(F.col("gain") - F.col("all") * F.log("all") > GAIN).drop("gain")
    smoothed = (n + F.col("words") * F.col("shorter")) / (F.col("all") + F.col("words"))
    rows = rows.join(kept, context, "left")
    return rows.withColumn("chance", F.coalesce(smoothed, "shorter")).drop("all", "words")


def word_chances(trained: DataFrame, asked: DataFrame, alone: DataFrame) -> DataFrame:
    """Probability of each word after the words before it (``w0``, ``w1``...), for all that are ``asked`` or ``trained``.

    ``alone`` has the ``chance`` of every word (``w0``) without context.  The tree grows by one
    word of context at a time, and a context that isn't kept passes on what the shorter one predicts.
    ``score_texts`` gives whole texts the same chances without a row for each word.
    """
    counted = trained.withColumn("n", F.lit(1)).union(asked.withColumn("n", F.lit(0)))
    counted = write_once(counted.groupBy(*_GRAM).agg(F.sum("n").alias("n")), "suffix-tree")
    chances = alone
    for depth in range(1, WORDS + 1):
        gram, context = _GRAM[:depth + 1], _GRAM[1:depth + 1]
        rows = counted if depth == WORDS else counted.groupBy(*gram).agg(F.sum("n").alias("n"))
        rows = write_once(rows.join(chances.withColumnRenamed("chance", "shorter"), gram[:-1]), "suffix-tree")
        chances = _in_context(rows, context).select(*gram, "chance")
    return chances


#: Bytes of text for each group of contexts, and training occurrences from which a word's contexts are spread over groups.
GROUP_BYTES, SPREAD = 3 << 20, 1 << 20
#: Places of words that a task handles at once.
PLACES = 1 << 19
#: Sums of logarithms are kept as whole numbers of this size: they compress well, and their order doesn't matter.
_STEP = 2.0**-24


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed with their bytes of equal weight side by side."""
    numbers = np.stack(columns).astype("<i8", copy=False)
    planes = numbers.view(np.uint8).reshape(*numbers.shape, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, columns * size * 8, "zstd"), np.uint8).reshape(columns, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two numbers in order."""
    return mix(mix(a.view(np.uint64)) + b.view(np.uint64)).view(np.int64)


def _whole(sums: np.ndarray) -> np.ndarray:
    return np.rint(sums / _STEP).astype(np.int64)


def _smooth(context: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of each word in its context, as ``_in_context`` has it; a context has each word once."""
    first, of = _distinct(context)
    total, words = (np.bincount(of, x, len(first)) for x in (n, n > 0))
    gain = np.bincount(of, n * np.log(np.maximum(n, 1) / shorter), len(first)) - total * np.log(np.maximum(total, 1))
    total, words = total[of], words[of]
    return np.where(gain[of] > GAIN, (n + words * shorter) / np.maximum(total + words, 1), shorter)


#: Slots in which tasks look up held words.
_SLOTS = 1 << 22


@lru_cache(1)
def _held(path: str) -> dict[str, np.ndarray]:
    """In a task, the held words by their codes, from 1 by frequency: ``hash``, ``n`` and the chance of their ``letters``.

    ``slots`` has the code of the most frequent word for each end of a hash; ``others`` are the hashes
    of the words that it has no place for, and ``codes`` theirs.
    """
    _held.cache_clear()
    table = _columns(path, "hash")
    _columns.cache_clear()  # words are spelt by now: the task needs no letters any more
    order = np.argsort(-table["n"], kind="stable")
    hashes = np.append(START, table["hash"][order])
    slots = np.zeros(_SLOTS, np.int32)
    slots[hashes[:0:-1] & _SLOTS - 1] = np.arange(len(order), 0, -1)
    codes = np.flatnonzero(slots[hashes & _SLOTS - 1] != np.arange(len(hashes)))
    codes = codes[np.argsort(hashes[codes])]
    letters = np.append(1.0, 10 ** table["spelt"][order])
    return {"hash": hashes, "n": np.append(0, table["n"][order]), "letters": letters, "slots": slots, "others": hashes[codes], "codes": codes}


@dataclass
class ContextGroups:
    """Scores the words of texts in groups by the word before them, so that each group has its contexts whole.

    Places of words travel packed, a run of texts at a time, and so do the sums that come back.
    A word is known by its rank among the held ones, else by its hash.  What a group can't know
    by itself is sent to it: the counts of words that aren't held, and, as the contexts of words with
    more than ``spread`` occurrences are spread over groups by the word before, how often a word
    follows such a one anywhere.  A task handles ``places`` of words at once.
    """

    held: str
    tokens: int
    distinct: int
    count: int
    spread: int
    places: int

    def _share(self, n: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Chance of a word without context, from its count and the probability of its letters."""
        return (n + letters * max(self.distinct, 1) + _LEAST) / max(self.tokens + self.distinct, 1)

    def _coded(self, hashes: np.ndarray) -> np.ndarray:
        """The codes of held words, and the hashes of others."""
        held = _held(self.held)
        word = held["slots"][hashes & _SLOTS - 1].astype(np.int64)
        missed = np.flatnonzero(held["hash"][word] != hashes)
        at, known = _find(held["others"], hashes[missed])
        word[missed] = hashes[missed]
        word[missed[known]] = held["codes"][at[known]]
        return word

    def _rare(self, words: np.ndarray) -> np.ndarray:
        """Which words aren't held."""
        return (words <= 0) | (words >= len(_held(self.held)["n"]))

    def _spread(self, words: np.ndarray) -> np.ndarray:
        """Which words' contexts are spread over groups."""
        return (words > 0) & (words <= np.count_nonzero(_held(self.held)["n"] > self.spread))

    def _places(self, hashes: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each word of texts of a ``size``: its code, those of the two before it, and its group."""
        word = self._coded(hashes)
        last, older = np.full(len(word), START), np.full(len(word), START)
        last[1:], older[2:] = word[:-1], word[:-2]
        starts = np.cumsum(size) - size
        last[starts], older[starts], older[starts[size > 1] + 1] = START, START, START
        group = _pair(last, np.where(self._spread(last), older, START)).view(np.uint64) % np.uint64(self.count)
        return word, last, older, group.astype(np.min_scalar_type(self.count))

    def _packed(self, parts: list[tuple], run: int) -> pa.RecordBatch:
        """A run of texts: a row with its keys and what held words add to their scores, and one for each group."""
        keys, *parts = zip(*parts)
        size, trained, asked, seen, base = (np.concatenate(parts.pop(0)) for _ in range(5))
        group = np.concatenate(parts.pop())
        order = np.argsort(group, kind="stable")
        edges = np.append(0, np.cumsum(np.bincount(group, minlength=self.count)))
        places = [np.concatenate(parts.pop(0))[order] for _ in range(3)]
        text = np.repeat(np.arange(len(size)), size)[order]
        own = np.flatnonzero(np.diff(edges))
        packed = [_pack(size, seen, base, asked)]
        for start, stop in zip(edges[own], edges[own + 1]):
            at = 2 * text[start:stop] + trained[text[start:stop]]
            packed.append(_pack(*(x[start:stop] for x in places), np.diff(at, prepend=0)))
        keys = pa.concat_arrays(keys)
        none = pa.nulls(len(own), pa.list_(keys.type))
        keys = pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys).cast(none.type), none])
        sizes = np.append(len(size), np.diff(edges)[own])
        columns = [pa.array(np.append(run % self.count, own)), pa.array(np.full(len(sizes), run)), keys, pa.array(sizes), pa.array(packed, pa.binary())]
        return pa.record_batch(columns, ["group", "run", "keys", "size", "data"])

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = _held(self.held)["n"]
        logs = np.log10(n + 1)
        pa.default_memory_pool().release_unused()
        run, parts, places = TaskContext.get().partitionId() << 32, [], 0
        for part in text_slices(batches, "text"):
            hashes, size = _hashes(split_words(part.column("text")))
            found = self._places(hashes, size)
            text, code = np.repeat(np.arange(len(size)), size), np.where(self._rare(found[0]), 0, found[0])
            seen, base = (np.bincount(text, x[code], len(size)) for x in (n > 0, logs))
            flags = (part.column(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("trained", "asked"))
            parts.append((part.column("key"), size, *flags, seen.astype(np.int64), _whole(base), *found))
            places += len(hashes)
            if places >= self.places:
                yield self._packed(parts, run)
                run, parts, places = run + 1, [], 0
        if parts:
            yield self._packed(parts, run)

    def _questions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words that aren't held or follow a spread word, packed by word, with the groups that ask for them."""

        def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
            word, last, group, trained = np.concatenate(parts, 1)
            first, row = _distinct(_pair(_pair(word, last), group))
            n = np.bincount(row, trained, len(first)).astype(np.int64)
            return _dealt(word[first] % self.count, word[first], last[first], group[first], n)

        parts, places = [], 0
        for part in text_slices(batches, "text"):
            hashes, size = _hashes(split_words(part.column("text")))
            word, last, _, group = self._places(hashes, size)
            spread = self._spread(last)
            asked = np.flatnonzero(spread | self._rare(word))
            trained = np.repeat(part.column("trained").to_numpy(zero_copy_only=False), size)
            parts.append(np.stack([x[asked].astype(np.int64) for x in (word, np.where(spread, last, START), group, trained)]))
            places += len(asked)
            if places >= self.places // 2:
                yield packed(parts)
                parts, places = [], 0
        if places:
            yield packed(parts)

    def _answers(self, asked: pa.Table, words: pa.Table) -> pa.Table:
        """For each group the words it asked for: count and chance if not held, and how often they follow a spread word.

        Rows without a group have sums over what follows each spread word.
        """
        if not len(asked):
            return pa.table([pa.array([], x) for x in _ANSWER.values()], [*_ANSWER])
        word, last, group, n = _unpacked(asked, 4)
        held, rare, spread = _held(self.held), np.flatnonzero(self._rare(word)), last != START
        alone, letters = (held[x][np.where(self._rare(word), 0, word)] for x in ("n", "letters"))
        order = np.argsort(words["hash"].to_numpy())
        at = order[np.searchsorted(words["hash"].to_numpy(), word[rare], sorter=order)]
        alone[rare], letters[rare] = words["n"].to_numpy()[at], 10 ** words["spelt"].to_numpy()[at]
        shorter = self._share(alone, letters)
        first, row = _distinct(_pair(word, last))
        n = np.bincount(row, n, len(first)).astype(np.int64)
        own = np.zeros((2, len(word)), np.int64)  # groups know the others
        own[:, rare] = alone[rare], shorter[rare].view(np.int64)
        found = _dealt(group, word, last, *own, n[row])

        first, n = first[spread[first] & (n > 0)], n[spread[first] & (n > 0)]
        kinds, of = np.unique(last[first], return_inverse=True)
        total, kept = (np.bincount(of, x, len(kinds)).astype(np.int64) for x in (n, n > 0))
        gain = np.bincount(of, n * np.log(n / shorter[first]), len(kinds)).astype(float)
        none = [pa.nulls(len(kinds), x) for x in (pa.int64(), pa.int64(), pa.binary())]
        sums = pa.table([*none, *map(pa.array, (kinds, total, kept, gain))], [*_ANSWER])
        return pa.concat_tables([pa.Table.from_batches([found]), sums], promote_options="default")

    def _answered(self, rows: DataFrame, words: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """What groups can't know by themselves, and for each spread word the number of words after it, and of different ones.

        Both numbers are 0 for a word that isn't kept as a context.
        """
        asked = rows.select("text", "trained").mapInArrow(self._questions, "group long, size long, data binary")

        def answers(asked: pa.Table, words: pa.Table) -> pa.Table:
            return self._answers(asked, words)

        schema = "group long, size long, data binary, w1 long, total long, words long, gain double"
        found = asked.groupBy("group").cogroup(words.groupBy(F.pmod("hash", F.lit(self.count)).alias("group"))).applyInArrow(answers, schema)
        found = write_once(found, "words")
        sums = found.filter("w1 is not null").groupBy("w1").agg(*(F.sum(x).alias(x) for x in ("total", "words", "gain")))
        sums = sums.filter(F.col("gain") - F.col("total") * F.log("total") > GAIN).collect()
        after = np.zeros((2, 1 + max((x.w1 for x in sums), default=0)), np.int64)
        for x in sums:
            after[:, x.w1] = x.total, x.words
        return found.filter("w1 is null").select("group", "size", "data"), after

    def _counted(self, sizes: np.ndarray, data: list[bytes]) -> tuple[np.ndarray, ...]:
        """Different grams of some places, with their numbers in training and their words; for each place its gram and its text."""
        found = np.concatenate([_unpack(x, 4, n) for x, n in zip(data, sizes)], 1)
        text = _running(found[3], sizes)
        gram = _pair(_pair(found[1], found[2]), found[0])
        first, row = _distinct(gram)
        return gram[first], np.bincount(row, text & 1, len(first)), *found[:3, first], row, text

    def _scored(self, places: pa.Table, answers: pa.Table, after: np.ndarray) -> pa.Table:
        """Score the places of a group; returns sums for each text of each run."""
        whole = places.filter(pc.is_valid(places["keys"]))
        places = places.filter(pc.is_null(places["keys"]))
        sizes, data = places["size"].to_numpy(), places["data"].to_pylist()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // self.places, prepend=-1))
        parts = [slice(a, b) for a, b in zip(cuts, np.append(cuts[1:], len(sizes)))]
        if not parts:
            return whole.drop_columns("group")
        if len(parts) == 1:
            *counted, row, text = self._counted(sizes, data)
        else:
            counted = [np.concatenate(x) for x in zip(*(self._counted(sizes[x], data[x])[:5] for x in parts))]
            first, row = _distinct(counted[0])
            counted = [x[first] if k != 1 else np.bincount(row, x, len(first)) for k, x in enumerate(counted)]
        gram = counted[0]
        chance, alone = self._chances(*counted[1:], answers, after)
        del counted
        values = [np.log10(chance + _LEAST), np.log10(alone + 1), alone > 0]
        packed, texts = [], []
        for part in parts:
            if len(parts) > 1:
                asked, *_, row, text = self._counted(sizes[part], data[part])
                row = np.searchsorted(gram, asked)[row]
            ends = np.cumsum(sizes[part])
            new = np.diff(text, prepend=-1) != 0
            new[ends[:-1]] = True
            starts = np.flatnonzero(new)
            *logs, known = (np.add.reduceat(x[row], starts, dtype=float) for x in values)
            sums = np.stack([*map(_whole, logs), known.astype(np.int64)])
            edges = np.searchsorted(starts, np.append(0, ends))
            for a, b in zip(edges, edges[1:]):
                packed.append(_pack(np.diff(text[starts[a:b]] >> 1, prepend=0), *sums[:, a:b]))
                texts.append(b - a)
        places = places.set_column(places.schema.get_field_index("size"), "size", pa.array(texts, pa.int64()))
        places = places.set_column(places.schema.get_field_index("data"), "data", pa.array(packed, places.schema.field("data").type))
        return pa.concat_tables([whole, places]).drop_columns("group")

    def _chances(
        self, n: np.ndarray, word: np.ndarray, last: np.ndarray, older: np.ndarray, answers: pa.Table, after: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each gram's word in its longest kept context, and the counts of words that aren't held (else 0)."""
        held, spread, rare = _held(self.held), self._spread(last), self._rare(word)
        code = np.where(rare, 0, word)
        chance, alone = self._share(held["n"][code], held["letters"][code]), np.zeros(len(word), np.int64)
        asked = np.flatnonzero(rare | spread)
        if len(asked):
            *keys, counts, shorter, follows = _unpacked(answers, 5)
            keys = _pair(*keys)
            order = np.argsort(keys)
            at = order[np.searchsorted(keys, _pair(word[asked], np.where(spread, last, START)[asked]), sorter=order)]
            chance[asked] = np.where(rare[asked], shorter.view(np.float64)[at], chance[asked])
            alone[asked] = counts[at]
            total, words = after[:, np.where(spread[asked] & (last[asked] < after.shape[1]), last[asked], 0)]
            chance[asked] = np.where(total > 0, (follows[at] + words * chance[asked]) / np.maximum(total + words, 1), chance[asked])
        near = np.flatnonzero(~spread)
        first, row = _distinct(_pair(last[near], word[near]))
        chance[near] = _smooth(last[near[first]], np.bincount(row, n[near], len(first)), chance[near[first]])[row]
        return _smooth(_pair(last, older), n, chance), alone

    def score(self, rows: DataFrame, words: DataFrame) -> DataFrame:
        """Score ``asked`` rows: ``key``, ``n_tokens``, ``n_known``, ``base`` (sum of log10 of counts plus one) and ``score``."""
        kind = rows.schema["key"].dataType.simpleString()
        run = f"run long, keys array<{kind}>, size long, data binary"
        answers, after = self._answered(rows, words)

        def scored(places: pa.Table, answers: pa.Table) -> pa.Table:
            return self._scored(places, answers, after)

        places = rows.mapInArrow(self._runs, f"group long, {run}").groupBy("group")
        sums = places.cogroup(answers.groupBy("group")).applyInArrow(scored, run)
        return sums.groupBy("run").applyInArrow(_added, f"key {kind}, n_tokens long, n_known long, base double, score double")


#: Columns of what is sent to groups.
_ANSWER = {
    "group": pa.int64(), "size": pa.int64(), "data": pa.binary(), "w1": pa.int64(), "total": pa.int64(), "words": pa.int64(), "gain": pa.float64()
}


def _dealt(group: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns of whole numbers into a row for each group."""
    order = np.argsort(group, kind="stable")
    own, starts = np.unique(group[order], return_index=True)
    columns = [x[order] for x in columns]
    edges = np.append(starts, len(order))
    packed = [_pack(*(x[a:b] for x in columns)) for a, b in zip(edges, edges[1:])]
    return pa.record_batch([pa.array(own.astype(np.int64)), pa.array(np.diff(edges)), pa.array(packed, pa.binary())], ["group", "size", "data"])


def _unpacked(rows: pa.Table, columns: int) -> np.ndarray:
    """The columns of all rows that ``_dealt`` packed."""
    return np.concatenate([_unpack(x, columns, n) for x, n in zip(rows["data"].to_pylist(), rows["size"].to_pylist())], 1)


def _running(steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Running sums that begin anew with each run of a size."""
    sums = np.cumsum(steps)
    starts = np.cumsum(sizes) - sizes
    return sums - np.repeat(sums[starts] - steps[starts], sizes)


def _added(parts: pa.Table) -> pa.Table:
    """Add up the sums of a run's texts."""
    whole = parts.filter(pc.is_valid(parts["keys"]))
    count = whole["size"][0].as_py()
    size, known, base, asked = _unpack(whole["data"][0].as_py(), 4, count)
    sums = np.stack([np.zeros(count, np.int64), base, known])
    others = parts.filter(pc.is_null(parts["keys"]))
    for data, texts in zip(others["data"].to_pylist(), others["size"].to_pylist()):
        text, *more = _unpack(data, 4, texts)
        sums[:, np.cumsum(text)] += np.stack(more)
    columns = [pc.list_flatten(whole["keys"]), size, sums[2], sums[1] * _STEP, sums[0] * _STEP]
    return pa.table(columns, ["key", "n_tokens", "n_known", "base", "score"]).filter(pa.array(asked > 0))


def _hashes(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words and of its end, and how many each text has."""
    return np.insert(found.hashes().view(np.int64), found.bounds[1:], STOP), np.diff(found.bounds) + 1


def score_texts(docs: DataFrame, trained_on: DataFrame | Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each text with a tree and with single-word counts, both learned from ``trained_on``.

    That is a table of texts, or a condition that says which of ``docs`` to learn from; with
    a condition, each text is read once for both.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts plus
    one) and ``score`` (by the tree).  A null or empty text is its end alone.  Repeated
    and null keys stay as they are.
    """
    yes, no = F.lit(True), F.lit(False)
    if isinstance(trained_on, DataFrame):
        none = F.lit(None).cast(docs.schema[key].dataType)
        rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), no.alias("trained"), yes.alias("asked"))
        rows = rows.union(trained_on.select(none, text, yes, no))
    else:
        rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(trained_on, no).alias("trained"), yes.alias("asked"))
    size = rows.agg(F.count_if("trained").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    count = 1 + size.bytes // GROUP_BYTES
    words = write_once(word_counts(rows, count), "words")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("words")).first()
    tokens, distinct = totals.n + size.texts, totals.words + (size.texts > 0)
    tree = build_tree(words.filter("n > 0"), size.texts)
    words = spelt_words(words, tree)
    end = docs.sparkSession.createDataFrame([(STOP, size.texts, float(np.log10(max(size.texts, 1) / max(tokens, 1))))], words.schema)
    groups = ContextGroups(held_words(words, end), tokens, distinct, count, SPREAD, PLACES)
    found = groups.score(rows, words.union(end)).withColumnRenamed("key", key)
    base = F.col("base") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))
    return found.select(key, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
