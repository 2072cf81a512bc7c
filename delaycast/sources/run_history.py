"""A stored history of the feed's runs, which each new stretch of the feed is merged into.

The runs lie in folders by departure day.  A merge writes the days that it changes anew,
beside the earlier ones, and then enters them in the list of versions.  The latest entry of
a day is the one in use.  So a merge that stops half-way changes nothing, a reader never has
files changed underneath, and days without news are neither read nor written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators.runs import RUN_KEY, latest_runs
from delaycast.schemas import FEED_FIELDS

_TYPES = {"numTreno": "int", "ritardoPart": "int", "ritardoArr": "int"}
_FIELDS = ", ".join(f"{f} {_TYPES.get(f, 'string')}" for f in FEED_FIELDS)
_SCHEMA = (
    f"departure bigint, {_FIELDS}, seen struct<polled_at: timestamp, poll_id: bigint, line_no: int>, "
    "polls array<bigint>, version string, day date"
)


class RunHistory:
    """The runs stored in ``folder``: each once, in the last state that any snapshot reported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _stored(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{path}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _versions(self) -> DataFrame:
        """The version in use of each day, with its number."""
        entries = self._stored("versions", "day date, version string, number bigint")
        return entries.groupBy("day").agg(F.max_by("version", "number").alias("version"), F.max("number").alias("number"))

    def read(self) -> DataFrame:
        """All runs, with the ten fields as the training job reads them, ``seen`` and ``polls``."""
        return self._stored("runs", _SCHEMA).join(self._versions().select("day", "version"), ["day", "version"]).drop("version")

    def merge(self, feed_rows: DataFrame) -> DataFrame:
        """Take up the runs of ``feed_rows``; returns the days that changed, one row each.

        Of two states the one reported later stays, whichever came first.  Merging the same
        rows again changes no day.
        """
        version = f"v-{uuid.uuid4().hex[:12]}"
        runs = latest_runs(feed_rows).withColumn("day", F.date_from_unix_date(F.floor(F.col("departure") / 86400).cast("int")))
        runs.write.parquet(f"{self.folder}/staged/{version}")
        fresh = self.spark.read.parquet(f"{self.folder}/staged/{version}").alias("fresh")
        held = self.read().join(fresh.select("day").distinct(), "day", "left_semi").alias("held")
        both = fresh.join(held, ["day", *RUN_KEY], "full_outer")
        news = F.col("held.seen").isNull() | (F.col("fresh.seen") > F.col("held.seen"))
        more = F.size(F.array_except("fresh.polls", "held.polls")) > 0
        changed = both.filter(F.col("fresh.seen").isNotNull() & (news | more)).select("day").distinct()
        number = (self._versions().agg(F.max("number")).first()[0] or 0) + 1
        entries = changed.select("day", F.lit(version).alias("version"), F.lit(number).cast("bigint").alias("number"))
        entries.write.parquet(f"{self.folder}/staged/{version}-days")
        entries = self.spark.read.parquet(f"{self.folder}/staged/{version}-days")

        fields = [c for c in fresh.columns if c not in ("day", *RUN_KEY, "polls")]
        newer = F.col("fresh.seen").isNotNull() & news
        none = F.array().cast("array<bigint>")
        polls = F.array_sort(F.array_union(F.coalesce("fresh.polls", none), F.coalesce("held.polls", none)))
        merged = both.select(
            "day", *RUN_KEY, *(F.when(newer, F.col(f"fresh.{c}")).otherwise(F.col(f"held.{c}")).alias(c) for c in fields), polls.alias("polls")
        )
        rows = merged.join(entries.select("day", "version"), "day").hint("rebalance", "day")
        rows.write.mode("append").partitionBy("version", "day").parquet(f"{self.folder}/runs")
        entries.write.mode("append").parquet(f"{self.folder}/versions")
        return entries.select("day")
