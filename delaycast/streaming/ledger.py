"""Tables written one micro-batch at a time, replay-safe.

Rows written by batch ``n`` live in partition ``batch_id=n`` (below any other
partition columns).  Writing a batch overwrites exactly its own partitions, so a
batch replayed after a failure rewrites the same rows instead of adding copies,
and reading "everything before batch ``n``" prunes to earlier partitions.  The
table lives in a shared folder, so a lost executor loses nothing.

After a number of batches the table is compacted: all rows so far are written
together as a snapshot, and later batches go to a new folder.  An entry in the list
of snapshots switches over in one step.  The earlier folders stay as they are, so the
last batch can still be replayed.  Reads take one snapshot and the few batches since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH = "batch_id"

#: Batches after which a table is compacted.
COMPACT_EVERY = 100


class BatchTable:
    """A Parquet table partitioned by ``partition_cols`` and then ``batch_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_cols: tuple[str, ...] = (),
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.path = path
        self.partition_cols = tuple(partition_cols)
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        self.compact_every = compact_every

    def _stored(self, path: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _stretch(self, batch_id: int | None = None) -> Row:
        """Where batch ``batch_id`` (the next one, if not given) belongs.

        ``first`` is the first batch of its stretch, ``snapshot`` holds the rows before
        and ``folder`` those since.
        """
        found = self._stored(f"{self.path}-snapshots", "first bigint, snapshot string, folder string, made_at timestamp")
        if batch_id is not None:
            found = found.filter(F.col("first") <= batch_id)
        return found.orderBy(F.desc("first"), F.desc("made_at")).first() or Row(first=0, snapshot=None, folder=self.path)

    def _rows(self, stretch: Row) -> DataFrame:
        later = self._stored(stretch.folder, self.schema)
        return self._stored(stretch.snapshot, self.schema).unionByName(later) if stretch.snapshot else later

    def read(self) -> DataFrame:
        """All rows written so far (empty if nothing was written)."""
        return self._rows(self._stretch())

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by batches before ``batch_id``."""
        return self._rows(self._stretch(batch_id)).filter(F.col(BATCH) < F.lit(batch_id))

    def of_batch(self, batch_id: int) -> DataFrame:
        """Rows written by batch ``batch_id``."""
        return self._stored(self._stretch(batch_id).folder, self.schema).filter(F.col(BATCH) == F.lit(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id``'s rows by ``df``."""
        stretch = self._stretch(batch_id)
        if batch_id - stretch.first >= self.compact_every:
            stretch = self.compact(batch_id)
        cols = [f.name for f in self.schema.fields if f.name != BATCH]
        rows = df.select(*cols)
        if self.partition_cols:  # few files per partition; Spark still splits a large one
            rows = rows.hint("rebalance", *self.partition_cols)
        (
            rows
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols, BATCH)
            .parquet(stretch.folder)
        )

    def compact(self, batch_id: int) -> Row:
        """Write all rows before ``batch_id`` together, and let it begin a new stretch."""
        name = f"{self.path}-{uuid.uuid4().hex[:12]}"
        writer = self.before(batch_id).hint("rebalance", *self.partition_cols).write
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(f"{name}-snapshot")
        stretch = Row(first=batch_id, snapshot=f"{name}-snapshot", folder=name)
        entry = self.spark.range(1).select(*(F.lit(v).alias(k) for k, v in stretch.asDict().items()), F.current_timestamp().alias("made_at"))
        entry.withColumn("first", F.col("first").cast("bigint")).write.mode("append").parquet(f"{self.path}-snapshots")
        return stretch


def latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the latest batch that wrote it (update-mode output)."""
    cols = [c for c in table.columns if c not in keys and c != BATCH]
    return (
        table.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
        .select(*keys, *[F.col("_row").getField(c).alias(c) for c in cols])
    )
