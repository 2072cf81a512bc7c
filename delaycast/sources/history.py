"""The combined history export: daily export files appended one after another.

Each file keeps its header line.  :func:`read_history_lines` reads export files as a
table of history lines: ``source_file`` and the ten text fields.  Such a table may also
have ``line_no``, the position in the file.  :func:`history_typed` and
:func:`history_inferred` type it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.numbers import strict_int
from delaycast.schemas import CSV_NULL, FEED_FIELDS, FEED_TEXT_SCHEMA, is_header_line

INT_FIELDS = ("numTreno", "ritardoPart", "ritardoArr")


def _export_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(header="true", escape='"', multiLine=str(multi_line).lower(), mode="PERMISSIVE")


def _with_file_name(lines: DataFrame) -> DataFrame:
    # The file name, not the path: the keyed split reads the export date from it.
    return lines.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))


def read_history_lines(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> DataFrame:
    """Read many export CSV files as one table of history lines, skipping each file's header.

    An empty field is null and a quoted empty text is "".  Texts may hold line breaks;
    where none do, ``multi_line=False`` lets Spark split large files among tasks.
    """
    reader = _export_reader(spark, multi_line).schema(FEED_TEXT_SCHEMA).option("nullValue", CSV_NULL)
    return _with_file_name(reader.csv(paths))


def read_history_csv(
    spark: SparkSession, paths: str | list[str], infer_types: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read many export CSV files with typed columns.

    With ``infer_types`` the column names come from the header and the types from
    the data; otherwise they are the training job's, and a bad integer reads as null.
    """
    if infer_types:
        return _with_file_name(_export_reader(spark, multi_line).option("inferSchema", "true").csv(paths))
    return history_typed(read_history_lines(spark, paths, multi_line))


def position_columns(lines: DataFrame) -> list[str]:
    """The columns that say where a line stood: its file and, if known, its number there."""
    return [c for c in ("source_file", "line_no") if c in lines.columns]


def history_lines(history_runs: DataFrame) -> DataFrame:
    """History lines without the header line of each file; repeated lines stay."""
    return history_runs.filter(~is_header_line())


def history_typed(history_runs: DataFrame) -> DataFrame:
    """History lines with the train number and both delays as strict integers."""
    return history_lines(history_runs).select(
        *position_columns(history_runs),
        *[strict_int(f).alias(f) if f in INT_FIELDS else F.col(f) for f in FEED_FIELDS],
    )


_INT = r"^[+-]?[0-9]+\z"
_DOUBLE = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"
_BOOL = r"^(?i)(true|false)\z"


def infer_field_types(lines: DataFrame, fields: list[str] = FEED_FIELDS) -> dict[str, str]:
    """Narrowest type holding every non-empty value of each field.

    The candidates are tried as a CSV reader does: int, bigint, double, boolean,
    then string; a field without any value is a string.  One aggregation pass over the lines; only the verdicts (one row)
    reach the driver.
    """
    checks = []
    for f in fields:
        v = F.when(F.col(f) != "", F.col(f))
        checks += [
            (F.count(v) > 0).alias(f"{f}__used"),
            F.bool_and(v.isNull() | (v.rlike(_INT) & v.try_cast("int").isNotNull())).alias(f"{f}__int"),
            F.bool_and(v.isNull() | (v.rlike(_INT) & v.try_cast("bigint").isNotNull())).alias(f"{f}__bigint"),
            F.bool_and(v.isNull() | v.rlike(_DOUBLE)).alias(f"{f}__double"),
            F.bool_and(v.isNull() | v.rlike(_BOOL)).alias(f"{f}__boolean"),
        ]
    verdict = lines.agg(*checks).first().asDict()
    types = {}
    for f in fields:
        fitting = [t for t in ("int", "bigint", "double", "boolean") if verdict[f"{f}__used"] and verdict[f"{f}__{t}"]]
        types[f] = next(iter(fitting), "string")
    return types


def history_inferred(history_runs: DataFrame) -> DataFrame:
    """History lines with each field cast to the type inferred from the data."""
    lines = history_lines(history_runs)
    types = infer_field_types(lines)
    cols = []
    for f in FEED_FIELDS:
        v = F.when(F.col(f) != "", F.col(f))
        cols.append(F.col(f).alias(f) if types[f] == "string" else v.try_cast(types[f]).alias(f))
    return lines.select(*position_columns(lines), *cols)
