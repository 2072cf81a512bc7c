"""Token ids of a corpus in binary files, with keyed access in constant time.

A folder holds shards.  A shard's ``.ids`` file is the raw ids of its documents in
ascending key order, as little-endian unsigned integers of 16 bits (32, if the
vocabulary needs them), each document closed by an end id.  Its ``.index`` file is a
minimal perfect hash from a key to the document's place in the shard, with a stored
fingerprint that tells strangers, and the offset of each document.  The table
``manifest`` lists the shards with their keys and the ids before them.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaycast.llm import perfect_hash
from delaycast.llm.bpe import as_binary
from delaycast.llm.byte_level import ByteLevelTokenizer, begin_with_space, split_pieces
from delaycast.llm.text import text_bytes, text_slices

#: Pieces whose ids a task remembers, and bytes of new ones that the library gets as one text.
REMEMBERED, JOINED_BYTES = 100_000, 1 << 14
#: Documents read from a shard at once.
READ_AT_ONCE = 1_000

_MANIFEST = "file string, first_key long, last_key long, documents long, ids long, id_bytes int"


@lru_cache(1)
def _library(source: str) -> Tokenizer:
    """The library's tokenizer, once a process and without threads of its own: a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(source)
    library.no_padding()
    library.no_truncation()
    return library


class PieceEncoder:
    """Encodes texts with the ``tokenizers`` library, which sees each distinct piece once.

    New pieces that begin with a space go to the library many at a time: joined, they fall
    apart again at their spaces, and the sizes of the tokens tell whose they are.
    """

    def __init__(self, tokenizer: ByteLevelTokenizer) -> None:
        self.added = tokenizer.added
        self.library = _library(tokenizer.source)
        self.token_sizes = np.array([len(x) for x in tokenizer.token_bytes])
        self.pieces = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's begin (and the last's end)."""
        found = [np.array(x.ids, np.uint32) for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])

    def _encode_new(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The pieces, in an order of their own, and their ids."""
        joined = begin_with_space(pieces) if not any(b" " in x for x in self.added) else np.zeros(len(pieces), bool)
        spaced, others = (pieces.filter(pa.array(x)) for x in (joined, ~joined))
        data, offsets = text_bytes(spaced)
        cuts = np.unique(np.append(offsets[np.searchsorted(offsets, np.arange(0, offsets[-1], JOINED_BYTES))], offsets[-1]))
        ids, _ = self._ask([data[start:end].tobytes().decode() for start, end in zip(cuts, cuts[1:])])
        bounds = np.searchsorted(np.append(0, np.cumsum(self.token_sizes[ids])), offsets)
        other_ids, other_bounds = self._ask([x.decode() for x in others.to_pylist()])
        lists = (pa.LargeListArray.from_arrays(pa.array(b), pa.array(i)) for b, i in ((bounds, ids), (other_bounds, other_ids)))
        return pa.concat_arrays([spaced, others]), pa.concat_arrays(list(lists))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's begin (and the last's end)."""
        pieces, bounds = split_pieces(texts, self.added)
        coded = pieces.dictionary_encode()
        if len(self.pieces) > REMEMBERED:
            self.pieces, self.ids = self.pieces[:0], self.ids[:0]
        new = coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, self.pieces)))
        if len(new):
            self.pieces, self.ids = (pa.concat_arrays([old, x]) for old, x in zip((self.pieces, self.ids), self._encode_new(new)))
        ids = self.ids.take(pc.index_in(coded.dictionary, self.pieces))
        ends = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(np.diff(ids.offsets.to_numpy())[coded.indices.to_numpy()], out=ends[1:])
        return ids.take(coded.indices).flatten().to_numpy(), ends[bounds]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: ByteLevelTokenizer, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode the texts into new files below ``folder`` and return the manifest.

    A null or empty text is its end id alone.  Documents with a null key can't be
    found again and are left out; of a repeated key, each document is written and
    the first is found.  A task that runs again writes files of its own, and the manifest names
    those of the attempt that Spark accepted.
    """

    kind = np.dtype("<u2" if len(tokenizer.token_bytes) <= 1 << 16 and end_id < 1 << 16 else "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer)
        files, path = pafs.FileSystem.from_uri(folder)
        name = f"shard-{uuid.uuid4().hex}"
        keys, sizes = [], []
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for part in text_slices(batches, text):
                ids, bounds = encoder.encode(part.column(text))
                out.write(np.insert(ids.astype(kind), bounds[1:], end_id).tobytes())
                keys.append(part.column(key).to_numpy(zero_copy_only=False))
                sizes.append(np.diff(bounds) + 1)
        if not keys:
            files.delete_file(f"{path}/{name}.ids")
            return
        keys = np.concatenate(keys)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        distinct, place = np.unique(keys, return_index=True)
        index = perfect_hash.build(distinct)
        order = np.argsort(perfect_hash.number(index, distinct))
        held = io.BytesIO()
        np.savez(held, **index, prints=perfect_hash.fingerprints(distinct)[order], places=place[order], offsets=offsets)
        with files.open_output_stream(f"{path}/{name}.index") as out:
            out.write(held.getbuffer())
        row = {"file": name, "first_key": keys[0], "last_key": keys[-1], "documents": len(keys), "ids": offsets[-1], "id_bytes": kind.itemsize}
        yield pa.RecordBatch.from_pylist([{k: v if isinstance(v, str) else int(v) for k, v in row.items()}], _ARROW_MANIFEST)

    files, path = pafs.FileSystem.from_uri(folder)
    files.create_dir(path)
    rows = docs.select(F.col(key).cast("long").alias(key), text).filter(F.col(key).isNotNull())
    shards = rows.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(write, _MANIFEST)
    shards.write.parquet(f"{folder}/written")
    return read_manifest(docs.sparkSession, folder)


_ARROW_MANIFEST = pa.schema(
    [("file", pa.string()), *((x, pa.int64()) for x in ("first_key", "last_key", "documents", "ids")), ("id_bytes", pa.int32())]
)


def read_manifest(spark, folder: str) -> DataFrame:
    """One row per shard with ``start``, the ids in the shards before it."""
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(_MANIFEST).parquet(f"{folder}/written")
    return shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


class Shard:
    """An open shard: its index in memory, its ids read as asked for."""

    def __init__(self, folder: str, file: str, id_bytes: int) -> None:
        files, path = pafs.FileSystem.from_uri(folder)
        with files.open_input_file(f"{path}/{file}.index") as held:
            self.index = dict(np.load(io.BytesIO(held.read())))
        self.ids = files.open_input_file(f"{path}/{file}.ids")
        self.id_bytes = id_bytes

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key's document in the shard; -1 if it has none."""
        number = perfect_hash.number(self.index, keys)
        known = (number >= 0) & (self.index["prints"][number] == perfect_hash.fingerprints(keys))
        return np.where(known, self.index["places"][number], -1)

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the documents at ``places``, one after another, their bounds, and where each begins in the shard."""
        begins, ends = self.index["offsets"][places], self.index["offsets"][places + 1]
        parts = []
        run = np.flatnonzero(np.append(True, begins[1:] != ends[:-1]))  # documents side by side are read at once
        for first, after in zip(run, np.append(run[1:], len(places))):
            size = int(ends[after - 1] - begins[first]) * self.id_bytes
            parts.append(np.frombuffer(self.ids.read_at(size, int(begins[first]) * self.id_bytes), f"<u{self.id_bytes}"))
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(ends - begins)]), begins


def read_token_files(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Look up each key: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds four little-endian bytes an id, the end id included.  Keys that no
    shard holds are left out; a key that is asked for twice is answered twice.
    """
    spark = keys.sparkSession
    shards = read_manifest(spark, folder).orderBy("first_key").toPandas()  # a row for each shard

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(shards.first_key.to_numpy(), batch.column(key).to_numpy(), side="right") - 1
            batch = pa.record_batch([pa.array(found, pa.int32()), batch.column(key)], ["shard", key])
            yield batch.filter(pa.array(found >= 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard = -1, None
        for batch in batches:
            number = batch.column("shard").to_numpy()
            cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(number, prepend=-1)), np.arange(0, len(number), READ_AT_ONCE)]))
            for first, after in zip(cuts, np.append(cuts[1:], len(number))):
                if number[first] != opened:
                    opened = number[first]
                    row = shards.iloc[opened]
                    shard = Shard(folder, row.file, row.id_bytes)
                wanted = batch.column(key).to_numpy()[first:after]
                places = shard.find(wanted)
                if len(places := places[(known := places >= 0)]):
                    ids, bounds, begins = shard.read(places)
                    start = pa.array(begins + int(shards.start[opened]), pa.int64())
                    yield pa.record_batch([pa.array(wanted[known]), start, as_binary(ids, bounds)], [key, "start", "ids"])

    rows = keys.select(F.col(key).cast("long").alias(key)).filter(F.col(key).isNotNull())
    routed = rows.mapInArrow(route, f"shard int, `{key}` long")
    return routed.repartition("shard").sortWithinPartitions("shard", key).mapInArrow(read, f"`{key}` long, start long, ids binary")
