"""ratelab: analytics over a dating-style site where users rate other users.

The package is a set of plain functions over Spark DataFrames:

* ``ratelab.sources``   read and write the raw feeds (CSV export lines, JSON
  messages, edge-list text, Parquet tables) and split valid rows from the
  ones that must be quarantined.
* ``ratelab.functions`` column expressions shared by several jobs (line and
  JSON validation, team-name normalisation, gender codes, UTC dates).
* ``ratelab.operators`` DataFrame-in / DataFrame-out building blocks:
  current ratings, statistics, rater filters, graph operators, PageRank,
  matrix factorisation, recommendations, sketches and profile enrichment.
* ``ratelab.plans``     end-to-end jobs that take ``(spark, base_dir)``, read
  the named tables under ``base_dir`` and return a DataFrame.
* ``ratelab.streaming`` Structured Streaming versions of the ingest and
  stateful jobs, with checkpointed progress.

The caller owns the SparkSession and every path.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
