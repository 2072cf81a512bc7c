"""Files that a job's tasks share, and samples that a model is fitted on."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.config import new_work_dir
from delaycast.llm.text import text_slices


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back: later steps start from these files."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_arrays(spark: SparkSession, **arrays: np.ndarray) -> str:
    """Write arrays to the shared folder and let Spark hand the files to every executor; returns their name."""
    name = f"arrays-{uuid.uuid4().hex}"
    folder = new_work_dir(spark, "arrays")
    files, path = pafs.FileSystem.from_uri(folder)
    files.create_dir(path)
    for key, array in arrays.items():
        with files.open_output_stream(f"{path}/{name}-{key}.npy") as out:
            np.lib.format.write_array(out, np.ascontiguousarray(array))
        spark.sparkContext.addFile(f"{folder}/{name}-{key}.npy")
    return name


def shared_array(name: str, key: str) -> np.ndarray:
    """In a task, memory-map an array that ``share_arrays`` wrote."""
    return np.load(SparkFiles.get(f"{name}-{key}.npy"), mmap_mode="r")


def with_scores(
    rows: DataFrame, text: str, score: Callable[[pa.Array], list[pa.Array]], added: dict[str, object], keep: list[str] | None = None
) -> DataFrame:
    """The ``keep`` columns (all, if not given) with those that ``score`` makes of a run of texts.

    ``added`` gives the new columns' names with a value of each one's type; they take
    the place of columns of the same names.
    """
    keep = [x for x in (rows.columns if keep is None else keep) if x not in added]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            kept = [part.column(x) for x in keep]
            yield pa.RecordBatch.from_arrays([*kept, *score(part.column(text))], [*keep, *added])

    schema = rows.select(*keep, *(F.lit(v).alias(k) for k, v in added.items())).schema
    return rows.select(*dict.fromkeys([*keep, text])).mapInArrow(scored, schema)


#: Bits of a filter, and of the run of them that each row holds while Spark builds it.
FILTER_BITS, _RUN_BITS = 1 << 26, 1 << 15


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size (8 MB) that passes each of the 64-bit ``hashes``, its only column, and few others.

    However many there are, no more reaches the driver; a crowded filter only lets more pass.
    """
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS))
    runs = hashes.groupBy(F.floor(bit / _RUN_BITS).alias("run")).agg(F.bitmap_construct_agg(bit % _RUN_BITS).alias("bits"))
    out = np.zeros((FILTER_BITS // _RUN_BITS, _RUN_BITS // 8), np.uint8)
    for run, bits in runs.toLocalIterator():
        out[run] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets pass."""
    bit = hashes.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``, up to ``most`` of them; of those with the same ``n``, all or none.

    ``counts`` is read twice.  No task or driver gets the rows: only how many have each ``n``.
    """
    least, total = 1 << 62, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).toLocalIterator():
        total += row.rows
        if total > most:
            break
        least = row.n
    return counts.filter(F.col("n") >= least)


def free_prefix(rows: DataFrame, prefix: str = "_") -> str:
    """A prefix that none of the columns begins with, for columns that a step adds and drops again."""
    while any(x.startswith(prefix) for x in rows.columns):
        prefix += "_"
    return prefix


def fold(key: str, parts: int) -> Column:
    """Part of a row, from 0, by the checksum of its key's text: fixed for good, and even."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def labelled_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows (all, if fewer), chosen by a hash of ``key``: the same ones each time."""
    total = rows.count()
    share = F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 20))
    return rows.filter(share < int(size / max(total, 1) * (1 << 20)) + 1)
