"""Feed snapshots: the day's export, fetched whole at each poll.

A snapshot line has ten positional text fields.  In a table of snapshot lines each
line also carries ``poll_id``, ``polled_at``, ``feed_day`` and ``line_no``.  Export
files arrive as CSV; :func:`read_snapshot_csv` and :func:`snapshot_csv_stream` read
them with the ten-field schema, as text, so that nothing is converted early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from delaycast.config import LOCAL_ZONE
from delaycast.functions.text import empty_if_null
from delaycast.schemas import CSV_NULL, FEED_FIELDS, FEED_TEXT_SCHEMA, is_blank_line

#: CSV options for the export: doubled quotes unescape, quoted fields may span
#: lines, and missing trailing fields are padded with null.  An empty field is null
#: too; :func:`snapshot_rows` turns those back into "".
CSV_OPTIONS = {
    "nullValue": CSV_NULL,
    "header": "false",
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


#: Export day and poll time of a snapshot, as its file's path may name them.
_STAMP = r"([0-9]{8})_([0-9]{8}T[0-9]{6})Z"


def snapshot_lines(feed_rows: DataFrame) -> DataFrame:
    """Snapshot lines as text with empty fields as ``""``; blank lines dropped.

    Header lines stay ordinary rows: they are recognised later, where it matters.
    """
    return feed_rows.filter(~is_blank_line()).select(
        "poll_id",
        "line_no",
        "polled_at",
        "feed_day",
        *[empty_if_null(f).alias(f) for f in FEED_FIELDS],
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("polled_at"),
        *FEED_FIELDS,
    )


def read_snapshot_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read export CSV files by position, all fields text, with the file of each line."""
    reader = spark.read.schema(FEED_TEXT_SCHEMA).options(**CSV_OPTIONS)
    return _with_file_position(reader.csv(paths))


def snapshot_csv_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, clean_source: str | None = None
) -> DataFrame:
    """Stream of export files landing in ``landing_dir``, oldest first.

    ``clean_source`` (``"delete"`` or ``"archive"``) removes processed files, as the
    poller deletes a snapshot once it is handled.
    """
    reader = spark.readStream.schema(FEED_TEXT_SCHEMA).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
    return _with_file_position(reader.csv(landing_dir))


def snapshot_rows(csv_lines: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Lines of export CSV files (from :func:`read_snapshot_csv`) as snapshot rows.

    Each file is one poll.  If its path holds ``yyyyMMdd_yyyyMMddTHHmmssZ``, these are
    its export day (``feed_day``) and the time of the poll in UTC (``polled_at``).
    Otherwise ``polled_at`` is the file's modification time, and ``feed_day`` the first
    ``yyyyMMdd`` in the file name (else the poll's date in ``zone``).  ``poll_id`` is a
    stable hash of the path, and ``line_no`` the line's position in the
    file.  Quoted line breaks make the reader keep each file in one task, in file
    order, so the position comes from ``monotonically_increasing_id`` numbered per
    file.  Empty and missing fields read as null; they become "" as the export
    wrote them, except the train number, which stays null (a line without one has
    no key).  Call it on a batch (in a stream, inside ``foreachBatch``).
    """
    path = F.col("source_file")
    day_in_path = F.coalesce(
        *[F.try_to_date(F.regexp_extract(path, p, 1), "yyyyMMdd") for p in (_STAMP, r"([0-9]{8})[^/]*$")]
    )
    time_in_path = F.try_to_timestamp(F.concat(F.regexp_extract(path, _STAMP, 2), F.lit("+0000")), F.lit("yyyyMMdd'T'HHmmssZ"))
    local_day = F.to_date(F.from_utc_timestamp(F.col("polled_at"), zone))
    positioned = csv_lines.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.partitionBy("source_file").orderBy("_pos")
    return positioned.select(
        F.xxhash64("source_file").alias("poll_id"),
        F.coalesce(time_in_path, "polled_at").alias("polled_at"),
        F.coalesce(day_in_path, local_day).alias("feed_day"),
        (F.row_number().over(w) - 1).cast("int").alias("line_no"),
        *[F.col(f) if f == "numTreno" else empty_if_null(f).alias(f) for f in FEED_FIELDS],
    )


def snapshot_table_stream(
    spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of snapshot-line Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
