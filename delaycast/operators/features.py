"""Training, clustering and scoring rows, and their feature vectors.

The regression's features are, in order, train number, departure delay, origin
index, destination index and class index; clustering uses train number, arrival
delay, departure delay, origin index and destination index.  Indexes and the
train number enter as magnitudes.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.numbers import lenient_int
from delaycast.operators.indexing import index_col
from delaycast.sources.history import history_lines, position_columns

#: Text columns indexed for the regression, and its feature columns.
REGRESSION_LABELS = ["stazPart", "stazArr", "categoria"]
REGRESSION_FEATURES = ["numTreno", "ritardoPart", *[index_col(c) for c in REGRESSION_LABELS]]
#: Columns a training row must have.
TRAINING_COLUMNS = ["categoria", "numTreno", "stazPart", "ritardoPart", "stazArr", "ritardoArr"]

#: Text columns indexed for clustering, and its feature columns.
CLUSTER_LABELS = ["stazPart", "stazArr"]
CLUSTER_FEATURES = ["numTreno", "ritardoArr", "ritardoPart", *[index_col(c) for c in CLUSTER_LABELS]]
CLUSTER_COLUMNS = ["numTreno", "ritardoArr", "ritardoPart", "stazPart", "stazArr"]


def training_rows(typed: DataFrame, *others: str) -> DataFrame:
    """Typed history rows with all six training columns present ("" counts), and any ``others``."""
    return typed.dropna(how="any", subset=TRAINING_COLUMNS).select(*position_columns(typed), *TRAINING_COLUMNS, *others)


def clustering_rows(history_runs: DataFrame) -> DataFrame:
    """History lines with lenient integers and the five clustering columns present."""
    lines = history_lines(history_runs).select(
        *position_columns(history_runs),
        lenient_int("numTreno").alias("numTreno"),
        lenient_int("ritardoArr").alias("ritardoArr"),
        lenient_int("ritardoPart").alias("ritardoPart"),
        "stazPart",
        "stazArr",
    )
    return lines.dropna(how="any", subset=CLUSTER_COLUMNS)


def assembler(columns: list[str], handle_invalid: str = "error", output: str = "features") -> VectorAssembler:
    """Vector of ``columns``; ``error`` fails on a null, ``skip`` drops the row
    (null or NaN feature)."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid=handle_invalid)


def as_array(c: str = "features"):
    """A vector column as ``array<double>``."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(c))
