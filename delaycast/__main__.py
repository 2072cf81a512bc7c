"""Run one delaycast job and write its result.

    python -m delaycast feed_ingest /data/tables /data/out/feed_ingest

(or submit ``delaycast/__main__.py`` with ``spark-submit`` and the same arguments;
set ``spark.checkpoint.dir`` to a shared folder)

or ``python -m delaycast --list`` for the job names.  The result is written as
Parquet (``--format`` picks another file format), replacing what is there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from delaycast.plans import clustering, feed, history, ingest, reports, retraining, scoring, timetable

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (ingest, ["feed_ingest", "feed_ingest_daily_key", "feed_publish_topic"]),
        (
            feed,
            [
                "feed_snapshot_read", "first_row_per_train", "feed_time_to_utc", "feed_time_to_utc_zoned",
                "attach_region", "unmatched_origins", "region_map_check", "feed_corrections",
                "feed_snapshot_growth", "late_reported_runs", "distinct_trains_by_region",
                "station_name_repair", "feed_topic_reconciliation",
            ],
        ),
        (
            history,
            [
                "history_read_typed", "history_read_inferred", "lenient_int_cast", "drop_incomplete_training_rows",
                "station_index_fit", "index_apply_strict", "feature_assemble", "train_test_split_keyed",
                "train_test_split_random", "delay_model_fit", "delay_model_training", "delay_model_training_random",
                "delay_predict", "preview_predictions", "model_save_load_roundtrip", "station_vocabulary",
                "station_delay_profile", "worst_trains_daily", "delay_percentiles_by_category",
                "region_delay_daily_history", "delay_model_tuning", "delay_model_recent_delays",
            ],
        ),
        (retraining, ["history_from_feed", "delay_model_refresh"]),
        (timetable, ["punctuality_report", "missed_connections", "vanished_trains"]),
        (
            scoring,
            [
                "topic_decode", "lenient_double_cast", "index_apply_keep", "feature_assemble_skip", "delay_scoring",
                "index_sink_append", "index_upsert_by_run", "malformed_messages_quarantine", "duplicate_messages",
            ],
        ),
        (
            reports,
            [
                "delay_by_region_hour", "prediction_error_by_category", "region_delay_totals",
                "quarantine_by_reason", "message_lateness", "prediction_error_daily",
            ],
        ),
        (
            clustering,
            [
                "clustering_index_fit", "feature_scale", "kmeans_fit", "kmeans_assign_fixed", "cluster_sizes_fixed",
                "kmeans_centres", "clustering_model_roundtrip", "run_clustering",
                "cluster_count_comparison",
            ],
        ),
    ]
    for name in names
}
JOBS["drop_incomplete_messages"] = scoring.drop_incomplete


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="delaycast", description="Run a delaycast job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output file format")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"delaycast-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
