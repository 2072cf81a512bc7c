"""delaycast: train-delay analytics on Spark.

The package turns raw train-run exports into analytics and live predictions:

* ``sources``   read feed snapshots, the history export, the message topic and the
  station-to-region map, and write to the topic and the search index;
* ``functions`` column expressions for the dirty text of the feed (lenient numbers,
  local times, JSON payloads);
* ``operators`` DataFrame-to-DataFrame building blocks (first sighting per key,
  region lookup, label indexes, feature vectors, splits, quality reports);
* ``plans``     whole jobs: ingest, training, scoring, clustering and reports, each a
  function of ``(spark, tables_dir)`` returning a DataFrame;
* ``streaming`` the same jobs as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
