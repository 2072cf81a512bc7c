"""Dashboard series over scored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.times import parse_iso_utc, parse_iso_utc_hour
from delaycast.operators.messages import quarantine_reasons
from delaycast.plans.scoring import score_records, trained_model
from delaycast.sources.tables import read_table
from delaycast.sources.topic import decode_topic


def valid_arrival() -> F.Column:
    """True for documents that report an arrival delay."""
    return F.col("ritardoArr").isNotNull() & ~F.isnan("ritardoArr")


def mean_valid_arrival() -> F.Column:
    """Mean arrival delay over documents where it is neither null nor NaN."""
    return F.avg(F.when(valid_arrival(), F.col("ritardoArr")))


def hourly_region_delay(scored: DataFrame) -> DataFrame:
    """Per origin region and departure hour (UTC): documents, mean actual and
    predicted arrival delay.  Documents whose departure text is not ISO UTC are
    left out."""
    rows = scored.withColumn("hour_start", parse_iso_utc_hour("oraPart")).filter(F.col("hour_start").isNotNull())
    return rows.groupBy("regione", "hour_start").agg(
        F.count("*").alias("docs"), mean_valid_arrival().alias("avg_arr"), F.avg("prediction").alias("avg_pred")
    )


def region_totals(scored: DataFrame) -> DataFrame:
    """Per region: documents, mean and largest prediction, mean arrival delay."""
    return scored.groupBy("regione").agg(
        F.count("*").alias("docs"),
        F.avg("prediction").alias("avg_pred"),
        F.max("prediction").alias("max_pred"),
        mean_valid_arrival().alias("avg_arr"),
    )


def error_figures() -> list[F.Column]:
    """RMSE, MAE and bias of the prediction against the reported arrival delay."""
    err = F.col("prediction") - F.col("ritardoArr")
    return [F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")]


def error_by_category(scored: DataFrame) -> DataFrame:
    """Per service class: RMSE, MAE and bias of the prediction against the reported
    arrival delay, over documents that report one."""
    return scored.filter(valid_arrival()).groupBy("categoria").agg(F.count("*").alias("n"), *error_figures())


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored topic, without writing its documents."""
    return score_records(read_table(spark, tables_dir, "topic_messages"), trained_model(spark, tables_dir))


def delay_by_region_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly region series of the scored topic."""
    return hourly_region_delay(_scored(spark, tables_dir))


def prediction_error_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model accuracy per service class over the scored topic."""
    return error_by_category(_scored(spark, tables_dir))


def region_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-region totals of the scored topic (the batch form of the live totals)."""
    return region_totals(_scored(spark, tables_dir))


def quarantine_counts(records: DataFrame) -> DataFrame:
    """Quarantined topic messages per UTC day of broker time and reason."""
    bad = quarantine_reasons(records, keep=("partition", "offset", "timestamp"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return bad.groupBy(utc_day.alias("day"), "reason").agg(
        F.count("*").alias("messages")
    )


def lateness_by_region(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long after departure messages reach the topic, per origin region.

    Lateness is broker time minus the decoded departure time, in minutes, over
    messages whose departure is ISO UTC text.  Percentiles come from a mergeable
    sketch, so a busy region is not sorted in one task.
    """
    decoded = decode_topic(records, keep=("partition", "offset", "timestamp"))
    late = decoded.select(
        "regione",
        ((F.unix_seconds("timestamp") - F.unix_seconds(parse_iso_utc("oraPart"))) / 60.0).alias("minutes"),
    ).filter(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        late.groupBy("regione")
        .agg(F.count("*").alias("messages"), q.alias("q"), F.max("minutes").alias("max_minutes"))
        .select(
            "regione",
            "messages",
            F.col("q")[0].alias("p50_minutes"),
            F.col("q")[1].alias("p90_minutes"),
            F.col("q")[2].alias("p99_minutes"),
            "max_minutes",
        )
    )


def daily_error(scored: DataFrame) -> DataFrame:
    """Per UTC departure day: RMSE, MAE and bias of predictions that have a report."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_iso_utc("oraPart")) / 86400).cast("int"))
    rows = scored.filter(valid_arrival()).withColumn("day", day).filter(F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.count("*").alias("n"), *error_figures())


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages per day and reason, to monitor the relay."""
    return quarantine_counts(read_table(spark, tables_dir, "topic_messages"))


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of topic messages after departure, per origin region."""
    return lateness_by_region(read_table(spark, tables_dir, "topic_messages"))


def prediction_error_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model accuracy per departure day over the scored topic."""
    model = trained_model(spark, tables_dir)
    return daily_error(score_records(read_table(spark, tables_dir, "topic_messages"), model))
