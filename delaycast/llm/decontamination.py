"""Passages of benchmark items in a corpus, found by winnowed fingerprints.

A window is a run of ten words of an item (all its words, if it has fewer).  Of the
five-word hashes in a window the least is its fingerprint.  A document keeps the same
one wherever the window occurs in it, so each shared window leads to an equal pair of
fingerprints.  Spark joins them, and each hit is extended to the whole window, word by
word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.shared import bit_filter, free_prefix, passes, write_once
from delaycast.llm.text import Words, byte_table, gram_hashes, split_words, text_slices

#: Words of a window and of a fingerprint.
SPAN, GRAM = 10, 5

#: A word is a run of ASCII letters, digits and characters beyond ASCII.
_TABLE = byte_table({0x20: bytes(b for b in range(128) if not chr(b).isalnum())})


def _full_windows(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``SPAN`` words begins, and where its least five-word hash does (the first of equal ones)."""
    starts = np.flatnonzero(text_of[SPAN - 1:] == text_of[:len(text_of) - SPAN + 1]) if len(text_of) >= SPAN else np.zeros(0, np.int64)
    prints, least = gram_hashes(hashes, GRAM), starts
    for k in range(1, SPAN - GRAM + 1):
        least = np.where(prints[starts + k] < prints[least], starts + k, least)
    return starts, least


def _runs(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words from each start to its end, as lists of texts."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.take(index).cast(pa.binary()).cast(pa.string()))


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Windows of all items: ``item``, ``print``, ``skip`` (words before the fingerprint) and ``window`` (words)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            words = split_words(part.column(text), _TABLE)
            hashes, text_of, sizes = words.hashes(), words.text_of, np.diff(words.bounds)
            starts, least = _full_windows(hashes, text_of)
            found = [(starts, least, np.full(len(starts), SPAN), gram_hashes(hashes, GRAM)[least])]
            for size in range(1, SPAN):
                first = words.bounds[:-1][sizes == size]
                found.append((first, first, np.full(len(first), size), gram_hashes(hashes, size)[first]))
            starts, least, sizes, prints = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch(
                [part.column("item").take(pa.array(text_of[starts])), pa.array(prints.view(np.int64)),
                 pa.array(least - starts, pa.int32()), _runs(words, starts, starts + sizes)],
                ["item", "print", "skip", "window"],
            )

    rows = items.select(F.col(key).cast("string").alias("item"), text)
    return rows.mapInArrow(cut, "item string, print long, skip int, window array<string>")


def mark_passages(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The documents' ``keep`` columns (all, if not given) with what they share with the items.

    ``n_words``, ``n_hit`` (words inside a window of an item) and ``items`` (the ids, as
    texts in order, of the items with a window in the document) take the place of columns
    of the same names.  Null and empty texts have no words.  An item without words has no
    windows; one without an id marks words, but isn't listed.  Rows are independent:
    repeated ones stay repeated.
    """
    added = ["n_words", "n_hit", "items"]
    keep = [x for x in (docs.columns if keep is None else keep) if x not in added]
    mark = free_prefix(docs)
    row, hits = mark + "row", mark + "hits"
    windows = write_once(item_windows(items, text=text), "windows")
    bits = bit_filter(windows.select("print"))
    short = [x[0] for x in windows.select(F.size("window")).distinct().collect() if x[0] < SPAN]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            words = split_words(part.column(text), _TABLE)
            hashes, text_of = words.hashes(), words.text_of
            places, prints = [np.unique(_full_windows(hashes, text_of)[1])], []
            prints.append(gram_hashes(hashes, GRAM)[places[0]])
            for size in short:
                grams = gram_hashes(hashes, size)
                places.append(np.flatnonzero(text_of[:len(grams)] == text_of[size - 1:]) if len(grams) else np.zeros(0, np.int64))
                prints.append(grams[places[-1]])
            places, prints = np.concatenate(places), np.concatenate(prints)
            known = np.flatnonzero(passes(bits, prints))
            known = known[np.argsort(places[known], kind="stable")]
            places, prints = places[known], prints[known]
            first = words.bounds[text_of[places]]
            begins = np.maximum(first, places - (SPAN - GRAM))
            around = _runs(words, begins, np.minimum(words.bounds[text_of[places] + 1], places + SPAN))
            found = pa.StructArray.from_arrays(
                [pa.array(places - first), pa.array(prints.view(np.int64)), pa.array(places - begins, pa.int32()), around],
                ["place", "print", "before", "around"],
            )
            bounds = pa.array(np.searchsorted(places, words.bounds), pa.int32())
            kept = [part.column(x) for x in (row, *keep)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(bounds, found)], [row, *keep, "n_words", hits]
            )

    rows = docs.withColumn(row, F.monotonically_increasing_id())
    found = F.lit(None).cast("array<struct<place long, print long, before int, around array<string>>>")
    schema = rows.select(row, *keep, F.lit(0).cast("long").alias("n_words"), found.alias(hits)).schema
    marked = write_once(rows.select(*dict.fromkeys([row, *keep, text])).mapInArrow(find, schema), "fingerprints")

    # a hit is the whole window around two equal fingerprints
    pairs = marked.select(row, F.inline(hits)).join(windows, "print").filter("before >= skip")
    same = F.slice("around", F.col("before") - F.col("skip") + 1, F.size("window")) == F.col("window")
    start = F.col("place") - F.col("skip")
    spans = pairs.filter(same).select(row, start.alias("start"), (start + F.size("window")).alias("end"), "item")
    earlier = Window.partitionBy(row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    shared = spans.groupBy(row).agg(F.sum(fresh).alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    return marked.drop(hits).join(shared, row, "left").select(
        *keep, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
