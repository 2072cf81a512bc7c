"""Label indexes: number each label of a text column by falling frequency.

Index 0 is the most frequent label; equal counts are ordered by label in UTF-16
code-unit order, which is the order MLlib's ``StringIndexer`` uses, so the table
computed here and the fitted model always agree.  The labels of a column are its
vocabulary (stations, service classes): it grows with the network, not with the
number of runs.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaycast.functions.text import utf16_order_key

#: Suffix of an index column: ``stazPart`` is indexed into ``stazPart_idx``.
INDEX_SUFFIX = "_idx"


def index_col(name: str) -> str:
    return f"{name}{INDEX_SUFFIX}"


def label_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, label, cnt)`` for every non-null label of every column.

    All columns are counted in one pass and one shuffle; counts are combined in
    each task first, so a frequent label does not weigh on one task.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.*")
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("cnt"))
    )


def label_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, label, cnt, idx)``: each column's labels numbered from 0."""
    w = Window.partitionBy("column_name").orderBy(F.col("cnt").desc(), utf16_order_key("label"))
    return label_counts(df, columns).withColumn("idx", (F.row_number().over(w) - 1).cast("double"))


def fit_indexer(df: DataFrame, columns: list[str], handle_invalid: str = "error") -> StringIndexerModel:
    """MLlib model indexing ``columns`` into ``<column>_idx``, fitted in one pass."""
    indexer = StringIndexer(
        inputCols=columns,
        outputCols=[index_col(c) for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )
    return indexer.fit(df)


def apply_index(model: StringIndexerModel, df: DataFrame, handle_invalid: str) -> DataFrame:
    """Index with ``model``: ``error`` fails on an unseen or null label, ``keep``
    gives it the index after the last label."""
    return model.copy().setHandleInvalid(handle_invalid).transform(df)
