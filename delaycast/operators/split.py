"""Train/test splits of the training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Multipliers of the keyed split's hash: the line number and the export date.
LINE_MULTIPLIER = 2654435761
DATE_MULTIPLIER = 40503


def keyed_bucket(line_col: str = "line_no", file_col: str = "source_file") -> Column:
    """Bucket 0-99 from a row's file position, stable across runs and layouts.

    ``((L * 2654435761 + D * 40503) mod 2^32) mod 100`` where ``L`` is the line
    and ``D`` the first eight-digit run of the file name (the export date; 0 if
    none).  For a 32-bit line and an eight-digit date the sum fits in 64 bits, so
    the arithmetic is exact.
    """
    d = F.coalesce(F.regexp_extract(F.col(file_col), r"([0-9]{8})", 1).try_cast("bigint"), F.lit(0))
    h = F.col(line_col).cast("bigint") * F.lit(LINE_MULTIPLIER) + d * F.lit(DATE_MULTIPLIER)
    return F.pmod(F.pmod(h, F.lit(4294967296)), F.lit(100)).cast("int")


def keyed_split(df: DataFrame, train_share: int = 80) -> DataFrame:
    """Add ``bucket`` and ``split`` (``train`` below ``train_share``, else ``test``)."""
    return df.withColumn("bucket", keyed_bucket()).withColumn(
        "split", F.when(F.col("bucket") < train_share, F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(df: DataFrame, train_weight: float = 0.8, seed: int = 1234) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_weight``, seeded.

    One pass, like ``randomSplit`` but as a column, so both sides come from one
    evaluation; the draw depends on the partitioning, as ``randomSplit``'s does.
    """
    return df.withColumn("split", F.when(F.rand(seed) < train_weight, F.lit("train")).otherwise(F.lit("test")))
