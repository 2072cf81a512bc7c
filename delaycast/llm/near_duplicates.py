"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is its set of five-word shingles.  Its signature holds 64 minima of 16
bits, so two sets of similarity s differ in about ``64 * (1 - s)`` of them.  The
signature is cut into 16 chunks of four minima.  If two signatures differ in fewer
than 32 minima, they differ in at most one within some chunk (pigeonhole); so each
chunk is indexed four times, each time without another minimum, and all pairs within
that distance meet under some key.  Pairs that meet are confirmed on the full sets.

Groups of copies stay linear in their size.  Equal sets are one class from the start.
Under each key, classes are first linked with the key's smallest class only; classes
that these links join need no further look.  Those of different components are compared by
signature, and where they are near, with the whole component at once.

Keys with many classes of different components come from a passage that many texts share.
Their classes are cut into blocks; each two blocks meet in a task of their own, which
compares the full sets and gives only the links that join something new.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.shared import write_once
from delaycast.llm.text import mix, split_words, text_slices

#: Words of a shingle, and the least similarity of linked documents in per cent.
SHINGLE, PERCENT = 5, 75
#: Minima of a signature, those of a chunk, and the distance that the index guarantees.
MINIMA, CHUNK = 64, 4
DISTANCE = 2 * (MINIMA // CHUNK) - 1
#: Documents that are compared with another one in one place, about.
COMPARED = 500
#: Classes of different components under one key, from which on they are compared in blocks, and the shingles of a block, about.
CROWD, BLOCK = 500, 1 << 18

_SEEDS = np.random.default_rng(9).integers(1, 2**32, (2, MINIMA), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (64-bit hashes) of each text, one text after another, and where each begins.

    A text with fewer than five words is one shingle of them all; without words it has none.
    """
    words = split_words(texts)
    hashes, count = words.hashes(), np.diff(words.bounds)
    number = np.where(count >= SHINGLE, count - SHINGLE + 1, count > 0)
    text = np.repeat(np.arange(len(count)), number)
    first = np.repeat(words.bounds[:-1] - np.cumsum(number) + number, number) + np.arange(number.sum())
    value = np.zeros(len(first), np.uint64)
    size = np.minimum(count, SHINGLE)[text]
    padded = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    for k in range(SHINGLE):
        value = mix(value + np.where(k < size, padded[first + k], np.uint64(k + 1)))
    order = np.lexsort([value, text])
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima of each non-empty set under 64 hash functions, as 16-bit numbers."""
    low = (sets >> np.uint64(16)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, MINIMA), np.uint16)
    for k in range(MINIMA):
        least = np.minimum.reduceat((low ^ _SEEDS[0, k]) * _SEEDS[1, k], bounds[:-1])
        out[:, k] = mix(least.astype(np.uint64)) & np.uint64(0xFFFF)
    return out


def _sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Of each document: size of its set, a hash of the set and its signature (16 chunks of 64 bits)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            sets, bounds = shingle_sets(part.column(text))
            size = np.diff(bounds)
            full = size > 0
            whole, chunks = np.zeros((2, len(size)), np.uint64), np.zeros((len(size), MINIMA // CHUNK), np.int64)
            if full.any():
                begins = bounds[:-1][full]
                whole[:, full] = np.add.reduceat(sets, begins), np.add.reduceat(mix(sets), begins)
                chunks[full] = signatures(sets, np.append(begins, len(sets))).view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(chunks.ravel()), MINIMA // CHUNK).cast(pa.list_(pa.int64()))
            whole = [pa.array(x.view(np.int64)) for x in whole]
            yield pa.record_batch([part.column(key), pa.array(size), *whole, lists], [key, "n_shingles", "set_a", "set_b", "chunks"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(sketch, f"`{key}` {kind}, n_shingles long, set_a long, set_b long, chunks array<long>")


def _index(classes: DataFrame, *columns: str | Column) -> DataFrame:
    """The index: ``columns`` under each key of a signature, which is a chunk without one of its minima."""
    keys = []
    for i in range(MINIMA // CHUNK):
        for k in range(CHUNK):
            mask = int(np.uint64(0xFFFF << 16 * k ^ 0xFFFFFFFFFFFFFFFF).astype(np.int64))
            keys.append(F.xxhash64(F.lit(i * CHUNK + k), F.col("chunks")[i].bitwiseAND(F.lit(mask))))
    return classes.select(F.posexplode(F.array(*keys)).alias("slot", "key"), *columns)


def _minima(chunks: pa.Array) -> np.ndarray:
    return chunks.flatten().to_numpy().view(np.uint16).reshape(-1, MINIMA)


def _within_distance(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose signatures differ in no more minima than the index guarantees."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            apart = (_minima(x.column("chunks_a")) != _minima(x.column("chunks_b"))).sum(1)
            yield x.select(["a", "b"]).filter(pa.array(apart <= DISTANCE))

    of = {x: classes.select(F.col("class").alias(x), F.col("chunks").alias(f"chunks_{x}")) for x in "ab"}
    return pairs.join(of["a"], "a").join(of["b"], "b").mapInArrow(compare, pairs.schema)


def _confirmed(ahead: DataFrame, members: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Links (a, b) that join each member of a group with what is near it among the classes sent ahead.

    Both have ``group`` and ``class``.  Full sets decide.  Links that would only repeat
    what others already join are left out, so there are no more of them than classes.
    A group with many members gets several places, each with all that is sent ahead.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sets, index, joined = [], [], None, None
        for part in text_slices(batches, text):
            own, bounds = shingle_sets(part.column(text))
            first, classes, links = part.column("ahead").to_pylist(), part.column("class").to_numpy(), []
            for i in range(part.num_rows):
                mine = own[bounds[i]:bounds[i + 1]]
                if first[i]:
                    if index is not None:  # the next group begins
                        names, sets, index = [], [], None
                    names.append(classes[i])
                    sets.append(mine)
                    continue
                if index is None:
                    size = np.array([len(x) for x in sets])
                    value, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
                    order = np.argsort(value, kind="stable")
                    index, joined = (value[order], owner[order]), np.zeros(len(sets), bool)
                low, high = (np.searchsorted(index[0], mine, side=x) for x in ("left", "right"))
                found = high - low
                at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
                both = np.bincount(index[1][at], minlength=len(size))
                near = np.flatnonzero(100 * both >= PERCENT * (len(mine) + size - both))
                if len(near):
                    new = near[~joined[near] | (np.arange(len(near)) == 0)]
                    joined[near] = True
                    links.extend((names[k], classes[i]) for k in new)
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    places = members.groupBy("group").agg(F.ceil(F.count("*") / COMPARED).alias("places"))
    place = F.pmod(F.xxhash64("class"), F.col("places")).alias("place")
    later = members.join(places, "group").select("group", place, "class", F.lit(False).alias("ahead"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("places") - 1)).alias("place")
    sent = later.union(ahead.join(places, "group").select("group", everywhere, "class", F.lit(True)))
    # what is sent grows with the corpus, so it is never broadcast
    sent = sent.join(docs.select(F.col(key).alias("class"), F.col(text)).hint("merge"), "class")
    near = sent.repartition("group", "place").sortWithinPartitions("group", "place", F.desc("ahead"))
    return near.mapInArrow(confirm, "a long, b long")


def _shared_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set of ``a``, how many shingles it shares with each one of ``b``.

    Shingles that many sets of ``b`` have are counted by a matrix product, the others one by one.
    """
    value, owner = np.concatenate(b), np.repeat(np.arange(len(b)), [len(x) for x in b])
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    distinct, which, times = np.unique(value, return_inverse=True, return_counts=True)
    common = times > len(b) / 8
    often, column = distinct[common], np.cumsum(common) - 1
    have = np.zeros((len(often), len(b)), np.float32)
    mine = common[which]
    have[column[which[mine]], owner[mine]] = 1
    value, owner = value[~mine], owner[~mine]
    for start in range(0, len(a), 64):
        some = a[start:start + 64]
        asked = np.stack([np.isin(often, x) for x in some]).astype(np.float32)
        for x, both in zip(some, asked @ have):
            low, high = (np.searchsorted(value, x, side=side) for side in ("left", "right"))
            found = high - low
            at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
            yield both.astype(np.int64) + np.bincount(owner[at], minlength=len(b))


def _linked_in_blocks(crowded: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Links (a, b) that join the components of ``crowded`` classes: each of these is compared with all others.

    ``crowded`` has ``class``, ``component`` and ``n_shingles``.  A task holds two blocks,
    and gives fewer links than it has classes.
    """

    def compare(table: pa.Table) -> pa.Table:
        sets = []
        for part in text_slices(table.to_batches(), text):
            own, bounds = shingle_sets(part.column(text))
            sets.extend(own[i:j] for i, j in zip(bounds, bounds[1:]))
        name, block = table.column("class").to_numpy(), table.column("block").to_numpy()
        group, size = np.unique(table.column("component").to_numpy(), return_inverse=True)[1], np.array([len(x) for x in sets])
        first, second, links = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max()), []
        for i, both in zip(first, _shared_shingles([sets[i] for i in first], [sets[i] for i in second])):
            near = second[(100 * both >= PERCENT * (size[i] + size[second] - both)) & (group[second] != group[i])]
            if len(near):
                joined, one = np.unique(group[near], return_index=True)
                links.extend((name[i], name[k]) for k in near[one])
                group[np.isin(group, joined)] = group[i]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    blocks = (crowded.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK + 1
    block, other = F.pmod(F.xxhash64("class"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sent = crowded.select("class", "component", block.alias("block"))
    sent = sent.join(docs.select(F.col(key).alias("class"), text).hint("merge"), "class")
    sent = sent.select("*", other.alias("other"))
    sent = sent.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
    return sent.groupBy("one", "two").applyInArrow(compare, "a long, b long")


def _near_in_run(
    slot: int, component: np.ndarray, size: np.ndarray, name: np.ndarray, crowded: np.ndarray, minima: np.ndarray
) -> Iterator[np.ndarray]:
    """Among the classes under one key, those near to one of a larger component: (component, class).

    Two classes that share several keys are looked at under the first one only, and two
    ``crowded`` ones not at all, as they meet in blocks.
    """
    values, number = np.unique(component, return_inverse=True)
    largest = np.bincount(number).argmax()
    for i in np.flatnonzero(number != largest):  # pairs within the largest component need no look
        others = np.flatnonzero((number != number[i]) & ((name > name[i]) | (number == largest)) & (crowded + crowded[i] < 2))
        differ = minima[others] != minima[i]
        close = differ.sum(1) <= DISTANCE
        others, differ = others[close], differ[close].reshape(-1, MINIMA // CHUNK, CHUNK)
        chunk = (differ.sum(2) <= 1).argmax(1)
        own = chunk * CHUNK + differ[np.arange(len(others)), chunk].argmax(1) == slot
        others = others[own]
        larger = (size[others] > size[i]) | ((size[others] == size[i]) & (component[others] < component[i]))
        yield np.stack([np.where(larger, component[others], component[i]), np.where(larger, name[i], name[others])], 1)


_INDEX = pa.schema([(x, pa.int64()) for x in ("key", "slot", "component", "size", "class", "crowded")] + [("chunks", pa.list_(pa.int64()))])


def _across_components(index: DataFrame) -> DataFrame:
    """From the ``index``, classes that are near to one of another, larger component: ``group`` and ``class``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in chain(batches, [None]):  # None: no more will come
            new = [pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip(batch.columns, _INDEX)], schema=_INDEX)] if batch else []
            table = pa.Table.from_batches(rest + new, _INDEX)
            if not table.num_rows:
                continue
            table = table.combine_chunks().to_batches()[0]
            keys = table.column("key").to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            if batch is not None:  # the last key may go on in the next batch
                rest, cuts = [table.slice(cuts[-2])], cuts[:-1]
            slots = table.column("slot").to_numpy()
            columns = [table.column(x).to_numpy() for x in ("component", "size", "class", "crowded")] + [_minima(table.column("chunks"))]
            found = [y for i, j in zip(cuts, cuts[1:]) for y in _near_in_run(slots[i], *(x[i:j] for x in columns))]
            if found:
                pairs = np.unique(np.concatenate(found), axis=0)
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["group", "class"])

    index = index.select(*_INDEX.names)
    return index.repartition("key").sortWithinPartitions("key").mapInArrow(search, "`group` long, class long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Of each class in the ``links`` (a, b): the smallest one that it reaches, as ``component``."""
    both = write_once(links.union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("class")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        labels = write_once(labels, "links")
        of_b = labels.select(F.col("class").alias("b"), "component")
        seen = both.join(of_b, "b").groupBy(F.col("a").alias("class")).agg(F.min("component").alias("near"))
        jump = labels.select(F.col("class").alias("component"), F.col("component").alias("far"))
        after = labels.join(seen, "class").join(jump, "component")
        after = after.select("class", F.least("component", "near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("moved"))
        after = write_once(after, "links")
        labels = after.drop("moved")
        if after.filter("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that the document reaches over links, itself
    included, and ``kept`` says that it is the document's own.  Keys are whole numbers.
    A text without words has no shingle and no link.  Documents with a null key are
    never linked: their ``component_id`` is null and they are kept.
    """
    rows = docs.select(F.col(key).cast("long").alias(key), text)
    sketch = write_once(_sketch(rows, key, text), "near-duplicates")
    whole = ["n_shingles", "set_a", "set_b"]
    classes = (
        sketch.filter((F.col("n_shingles") > 0) & F.col(key).isNotNull())
        .groupBy(*whole).agg(F.min(F.struct(F.col(key).alias("class"), "chunks")).alias("x")).select(*whole, "x.*")
    )
    classes = write_once(classes, "near-duplicates")
    shared = _index(classes, "class").groupBy("key").agg(F.min("class").alias("a"), F.count("*").alias("n")).filter("n > 1")
    met = _index(classes, F.col("class").alias("b")).join(shared, "key").filter("a != b").select("a", "b").distinct()
    met = write_once(met, "near-duplicates")
    near = write_once(_within_distance(met, classes), "near-duplicates").select(F.col("a").alias("group"), F.col("b").alias("class"))
    hubs = near.select("group", F.col("group").alias("class")).distinct()
    links = write_once(_confirmed(hubs, near, rows, key, text), "near-duplicates")
    components = connected(links)

    # what only the smallest class under a key was compared with, may still be near to others there
    partners = met.select(F.col("a").alias("class")).union(met.select("b")).distinct()
    partners = classes.join(partners, "class").join(components, "class", "left")
    partners = partners.select("class", "chunks", "n_shingles", F.coalesce("component", "class").alias("component"))
    sizes = partners.groupBy("component").agg(F.count("*").alias("size"))
    partners = write_once(partners.join(sizes, "component"), "near-duplicates")
    mixed = _index(partners, "component").groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    mixed = write_once(mixed.filter("x != y and n > 2").select("key", "n"), "near-duplicates")
    crowded = _index(partners, "class").join(mixed.filter(F.col("n") > CROWD), "key").select("class").distinct()
    crowded = write_once(crowded, "near-duplicates")
    in_blocks = _linked_in_blocks(partners.join(crowded, "class"), rows, key, text)
    links = links.union(write_once(in_blocks, "near-duplicates"))
    partners = partners.join(crowded.withColumn("crowded", F.lit(1)), "class", "left").na.fill(0, ["crowded"])
    index = _index(partners, "component", "size", "class", "crowded", "chunks")
    more = _across_components(index.join(mixed.filter(F.col("n") <= CROWD), "key"))
    more = write_once(more, "near-duplicates")
    members = partners.select(F.col("component").alias("group"), "class").join(more.select("group").distinct(), "group", "left_semi")
    links = write_once(links.union(_confirmed(more, members, rows, key, text)), "near-duplicates")
    components = connected(links)

    names = classes.select(*whole, "class").join(components, "class", "left")
    names = names.select(*whole, F.coalesce("component", "class").alias("component_id"))
    linked = sketch.select(key, *whole).join(names, whole, "left")
    component = F.when(F.col(key).isNotNull(), F.coalesce("component_id", key))
    return linked.select(key, "n_shingles", component.alias("component_id"), F.coalesce(component == F.col(key), F.lit(True)).alias("kept"))
