"""Jobs over the raw feeds and the stored copies of the rating log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.operators import ratings as R, stats
from ratelab.operators.reconcile import contradicting_ratings
from ratelab.plans.sql_common import LOG_CTE, with_ctes
from ratelab.session import cut_lineage, scratch_dir
from ratelab.sources import feeds, parquet_io
from ratelab.sources.tables import rating_log, read_table


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "rating_lines").select("file_name", "line_no", "line")


def _messages(spark, base_dir):
    return read_table(spark, base_dir, "rating_json").select("msg_id", "received_at", "body")


def _split_store(classified: DataFrame, work: str, flag: str, valid_value) -> tuple[str, str]:
    """Store one parse pass as two folders: accepted rows and quarantine."""
    stored = classified.withColumn("_ok", F.col(flag) == F.lit(valid_value))
    stored = cut_lineage(stored)
    stored.where(F.col("_ok")).drop("_ok").write.mode("errorifexists").parquet(f"{work}/accepted")
    stored.where(~F.col("_ok")).drop("_ok").write.mode("errorifexists").parquet(f"{work}/rejected")
    return f"{work}/accepted", f"{work}/rejected"


# Valid CSV lines: one CR stripped, >= 3 comma fields, first three ASCII digits
# fitting BIGINT, BIGINT, INT.
LINES_CTE = """l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM rating_lines),
p AS (SELECT *, string_split(t, ',') AS f FROM l),
c AS (
  SELECT file_name, line_no, line, t,
         CASE WHEN len(f) >= 3
               AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
              THEN 1 ELSE 0 END AS ok,
         TRY_CAST(f[1] AS BIGINT) AS from_user_id, TRY_CAST(f[2] AS BIGINT) AS to_user_id,
         TRY_CAST(f[3] AS INTEGER) AS rating
  FROM p)"""


def scan_rating_lines(spark: SparkSession, base_dir: str,
                      work_dir: str | None = None) -> DataFrame:
    """CSV export lines read into typed ratings, with file and line.

    One parse pass stores the typed ratings and, apart from them, the
    quarantine of lines that are not ratings; the stored ratings are
    returned.
    """
    work = work_dir or scratch_dir(spark, "scan-lines")
    classified = feeds.classify_lines(_lines(spark, base_dir)).where(F.col("status") != "empty")
    accepted, _ = _split_store(
        classified.select("file_name", "line_no", "line", "status", "from_user_id", "to_user_id", "rating"),
        work, "status", "valid")
    return spark.read.parquet(accepted).select("file_name", "line_no", "from_user_id", "to_user_id", "rating")


SCAN_RATING_LINES_SQL = with_ctes(LINES_CTE, """
SELECT file_name, line_no, from_user_id, to_user_id, rating FROM c WHERE ok = 1 AND t <> ''""")


def quarantine_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV export lines that cannot be read as ratings."""
    return feeds.quarantine_rating_lines(_lines(spark, base_dir))


QUARANTINE_RATING_LINES_SQL = with_ctes(LINES_CTE, """
SELECT file_name, line_no, line FROM c WHERE ok = 0 AND t <> ''""")


def rating_lines_file_summary(spark: SparkSession, base_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Per export file: lines, valid, invalid, empty, header flag.

    The typed ratings and the summary are stored side by side; the stored
    summary is returned.
    """
    work = work_dir or scratch_dir(spark, "lines-summary")
    classified = cut_lineage(feeds.classify_lines(_lines(spark, base_dir)))
    (classified.where(F.col("status") == "valid")
     .select("file_name", "line_no", "from_user_id", "to_user_id", "rating")
     .write.mode("errorifexists").parquet(f"{work}/ratings"))
    summary = feeds.lines_file_summary(classified)
    summary.write.mode("errorifexists").parquet(f"{work}/file-summary")
    return parquet_io.read_back(spark, f"{work}/file-summary", summary)


RATING_LINES_FILE_SUMMARY_SQL = with_ctes(LINES_CTE, """
SELECT file_name, count(*) AS n_lines,
       sum(CASE WHEN t <> '' AND ok = 1 THEN 1 ELSE 0 END)::BIGINT AS n_valid,
       sum(CASE WHEN t <> '' AND ok = 0 THEN 1 ELSE 0 END)::BIGINT AS n_invalid,
       sum(CASE WHEN t = '' THEN 1 ELSE 0 END)::BIGINT AS n_empty,
       coalesce(bool_or(line_no = 1 AND lower(t) = 'fromuserid,touserid,rating'), false) AS has_header
FROM c GROUP BY file_name""")


def rating_summary_report(spark: SparkSession, base_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Whole statistics job over the CSV exports.

    Parses the lines (quarantining the invalid ones), converts the valid
    rows to JSON records, stores them as Parquet in a new folder, reports
    the top ten raters and rated users from that copy, and returns the
    overall count, mean, lowest and highest score.
    """
    work = work_dir or scratch_dir(spark, "summary-report")
    classified = feeds.classify_lines(_lines(spark, base_dir)).where(F.col("status") != "empty")
    accepted, _ = _split_store(classified, work, "status", "valid")
    valid = spark.read.parquet(accepted).select("from_user_id", "to_user_id", "rating")
    feeds.ratings_to_json(valid).write.mode("errorifexists").text(f"{work}/json")
    parquet_io.write_new(valid, f"{work}/ratings")
    stored = spark.read.parquet(f"{work}/ratings")
    stats.most_active_users(stored).write.mode("errorifexists").parquet(f"{work}/top-raters")
    stats.most_rated_users(stored).write.mode("errorifexists").parquet(f"{work}/top-rated")
    return stats.rating_stats(stored)


RATING_SUMMARY_REPORT_SQL = with_ctes(LINES_CTE, """
SELECT count(*) AS ct, avg(rating)::DOUBLE AS average, min(rating) AS minimum, max(rating) AS maximum
FROM c WHERE ok = 1 AND t <> ''""")


# Valid JSON messages: an object holding exactly one complete id key pair and
# rating, all three plain JSON integers fitting BIGINT, BIGINT, INT.
MESSAGES_CTE = """m AS (
  SELECT msg_id, received_at, body,
         CASE WHEN json_valid(body) THEN body END AS j FROM rating_json),
k AS (
  SELECT *, json_type(j) = 'OBJECT' AS is_obj,
         json_exists(j, '$.from') AND json_exists(j, '$.to') AS short_pair,
         json_exists(j, '$.fromUserId') AND json_exists(j, '$.toUserId') AS long_pair
  FROM m),
s AS (
  SELECT *, CASE WHEN short_pair THEN json_extract(j, '$.from') ELSE json_extract(j, '$.fromUserId') END AS fj,
            CASE WHEN short_pair THEN json_extract(j, '$.to') ELSE json_extract(j, '$.toUserId') END AS tj,
            json_extract(j, '$.rating') AS rj
  FROM k),
v AS (
  SELECT *, coalesce(is_obj AND (short_pair <> long_pair)
              AND json_type(fj) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(fj AS VARCHAR) AS BIGINT) IS NOT NULL
              AND json_type(tj) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(tj AS VARCHAR) AS BIGINT) IS NOT NULL
              AND json_type(rj) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(rj AS VARCHAR) AS INTEGER) IS NOT NULL,
              false) AS ok
  FROM s)"""


def scan_rating_json(spark: SparkSession, base_dir: str,
                     work_dir: str | None = None) -> DataFrame:
    """JSON messages read into typed ratings, both id namings accepted.

    One parse pass stores the typed ratings and, apart from them, the
    quarantine of messages that are not ratings; the stored ratings are
    returned.
    """
    work = work_dir or scratch_dir(spark, "scan-json")
    accepted, _ = _split_store(feeds.classify_messages(_messages(spark, base_dir)), work, "valid", True)
    return spark.read.parquet(accepted).select("msg_id", "received_at", "from_user_id", "to_user_id", "rating")


SCAN_RATING_JSON_SQL = with_ctes(MESSAGES_CTE, """
SELECT msg_id, received_at, CAST(CAST(fj AS VARCHAR) AS BIGINT) AS from_user_id,
       CAST(CAST(tj AS VARCHAR) AS BIGINT) AS to_user_id, CAST(CAST(rj AS VARCHAR) AS INTEGER) AS rating
FROM v WHERE ok""")


def quarantine_rating_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON messages that are not valid ratings, unchanged."""
    return feeds.quarantine_rating_json(_messages(spark, base_dir))


QUARANTINE_RATING_JSON_SQL = with_ctes(MESSAGES_CTE, "SELECT msg_id, received_at, body FROM v WHERE NOT ok")


def json_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level keys of all JSON messages with their inferred type."""
    return feeds.json_schema_report(_messages(spark, base_dir))


JSON_SCHEMA_REPORT_SQL = """
WITH o AS (SELECT body FROM rating_json WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
kv AS (SELECT unnest(json_keys(body)) AS col_name, body FROM o),
t AS (SELECT col_name, json_extract(body, '$."' || col_name || '"') AS x FROM kv),
u AS (SELECT col_name, json_type(x) AS ty, TRY_CAST(CAST(x AS VARCHAR) AS BIGINT) AS xi FROM t),
c AS (SELECT col_name, ty IN ('BIGINT', 'UBIGINT') AND xi IS NOT NULL AS is_int,
             ty IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AS is_num, ty = 'BOOLEAN' AS is_bool,
             ty <> 'NULL' AS nonnull FROM u)
SELECT col_name,
       CASE WHEN sum(nonnull::INT) = 0 THEN 'string'
            WHEN sum((nonnull AND is_int)::INT) = sum(nonnull::INT) THEN 'bigint'
            WHEN sum((nonnull AND is_num)::INT) = sum(nonnull::INT) THEN 'double'
            WHEN sum((nonnull AND is_bool)::INT) = sum(nonnull::INT) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(*) AS n_present
FROM c GROUP BY col_name"""


def ratings_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated rating log as compact JSON records, keyed by rating_id."""
    log = R.dedupe_log(rating_log(spark, base_dir))
    return log.select("rating_id", feeds.rating_json_value().alias("value"))


RATINGS_TO_JSON_SQL = with_ctes(LOG_CTE, """
SELECT rating_id, '{"fromUserId":' || from_user_id || ',"toUserId":' || to_user_id ||
       ',"rating":' || coalesce(CAST(rating AS VARCHAR), 'null') || '}' AS value FROM log""")


def ratings_parquet_roundtrip(spark: SparkSession, base_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """The deduplicated rating log stored as Parquet in a new folder and read back."""
    path = f"{work_dir or scratch_dir(spark, 'roundtrip')}/rating-log"
    log = R.dedupe_log(rating_log(spark, base_dir))
    parquet_io.write_new(log, path)
    return parquet_io.read_back(spark, path)


RATINGS_PARQUET_ROUNDTRIP_SQL = with_ctes(LOG_CTE, "SELECT * FROM log")


def rating_log_partitioned_write(spark: SparkSession, base_dir: str,
                                 work_dir: str | None = None) -> DataFrame:
    """The deduplicated rating log stored with one folder per UTC rating date.

    After the first write, the rows of the earliest date are written again
    with dynamic partition overwrite, which replaces that date only; the
    stored table is then read back with its written schema.
    """
    path = f"{work_dir or scratch_dir(spark, 'by-date')}/rating-log"
    rows = parquet_io.with_rated_date(R.dedupe_log(rating_log(spark, base_dir)))
    parquet_io.write_new(rows, path, ("rated_date",))
    stored = parquet_io.read_back(spark, path, rows)
    first = stored.agg(F.min("rated_date")).first()[0]
    if first is not None:
        again = cut_lineage(stored.where(F.col("rated_date") == F.lit(first)))
        parquet_io.replace_dates(spark, again, path)
    return parquet_io.read_back(spark, path, rows).select(*rows.columns)


RATING_LOG_PARTITIONED_WRITE_SQL = with_ctes(LOG_CTE, """
SELECT *, CAST(timezone('UTC', rated_at) AS DATE) AS rated_date FROM log""")


def consolidate_rating_sources(spark: SparkSession, base_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """The log, CSV export and JSON feed merged into one table tagged by source.

    Rejected CSV lines and JSON messages are stored in quarantine folders;
    the merged table is stored and read back.
    """
    work = work_dir or scratch_dir(spark, "consolidate")
    log = R.dedupe_log(rating_log(spark, base_dir)).select(
        F.lit("log").alias("source"), "from_user_id", "to_user_id", "rating")
    lines = feeds.classify_lines(_lines(spark, base_dir)).where(F.col("status") != "empty")
    csv_ok, _ = _split_store(lines, f"{work}/csv", "status", "valid")
    msgs = feeds.classify_messages(_messages(spark, base_dir))
    json_ok, _ = _split_store(msgs, f"{work}/json", "valid", True)
    csv = spark.read.parquet(csv_ok).select(
        F.lit("csv").alias("source"), "from_user_id", "to_user_id", "rating")
    js = spark.read.parquet(json_ok).select(
        F.lit("json").alias("source"), "from_user_id", "to_user_id", "rating")
    merged = reduce(DataFrame.unionByName, [log, csv, js])
    parquet_io.write_new(merged, f"{work}/merged")
    return parquet_io.read_back(spark, f"{work}/merged", merged)


CONSOLIDATE_RATING_SOURCES_SQL = (
    "WITH " + LOG_CTE + ", " + LINES_CTE + ", " + MESSAGES_CTE + """
SELECT 'log' AS source, from_user_id, to_user_id, rating FROM log
UNION ALL SELECT 'csv', from_user_id, to_user_id, rating FROM c WHERE ok = 1 AND t <> ''
UNION ALL SELECT 'json', CAST(CAST(fj AS VARCHAR) AS BIGINT), CAST(CAST(tj AS VARCHAR) AS BIGINT),
                 CAST(CAST(rj AS VARCHAR) AS INTEGER) FROM v WHERE ok""")


def scan_export_files(spark: SparkSession, base_dir: str,
                      work_dir: str | None = None) -> DataFrame:
    """The CSV export lines written back out as gzip text files, one folder per
    export file, and read with the delimited-file reader.

    Malformed lines are dropped by the reader, so the result holds the same
    typed ratings as the line parser, one row per valid line.  A large
    export may be written as several part files of its folder.
    """
    from ratelab.sources.files import scan_ratings
    work = work_dir or scratch_dir(spark, "export-files")
    lines = _lines(spark, base_dir)
    (lines.hint("rebalance", "file_name")
     .select(F.regexp_replace("file_name", r"[^A-Za-z0-9_.-]", "_").alias("export"),
             F.regexp_replace("line", r"\r\z", "").alias("value"))
     .write.mode("errorifexists").partitionBy("export").option("compression", "gzip").text(f"{work}/exports"))
    return scan_ratings(spark, f"{work}/exports", on_error="drop")


SCAN_EXPORT_FILES_SQL = with_ctes(LINES_CTE, """
SELECT from_user_id, to_user_id, rating FROM c WHERE ok = 1 AND t <> ''""")


def json_messages_to_table(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The JSON messages as a stored table whose columns and types follow the messages."""
    work = work_dir or scratch_dir(spark, "json-table")
    parquet_io.write_new(feeds.typed_messages(_messages(spark, base_dir)), f"{work}/messages")
    return spark.read.parquet(f"{work}/messages")


def reconcile_rating_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole audit job: pairs for which the log, the CSV exports and the JSON messages differ."""
    return contradicting_ratings({
        "log": (rating_log(spark, base_dir), ("rated_at", "rating_id")),
        "csv": (feeds.scan_rating_lines(_lines(spark, base_dir)), ("file_name", "line_no")),
        "json": (feeds.scan_rating_json(_messages(spark, base_dir)), ("received_at", "msg_id"))})


RECONCILE_RATING_SOURCES_SQL = with_ctes(LINES_CTE + ",\n" + MESSAGES_CTE, """
, said AS (
  SELECT from_user_id, to_user_id, rating, 'log' AS source, row_number() OVER (
    PARTITION BY from_user_id, to_user_id ORDER BY rated_at DESC, rating_id DESC) AS age FROM rating_log
  UNION ALL SELECT from_user_id, to_user_id, rating, 'csv', row_number() OVER (
    PARTITION BY from_user_id, to_user_id ORDER BY file_name DESC, line_no DESC) FROM c WHERE ok = 1
  UNION ALL SELECT f, t, r, 'json', row_number() OVER (PARTITION BY f, t ORDER BY received_at DESC, msg_id DESC) FROM (
    SELECT CAST(CAST(fj AS VARCHAR) AS BIGINT) AS f, CAST(CAST(tj AS VARCHAR) AS BIGINT) AS t,
           CAST(CAST(rj AS VARCHAR) AS INTEGER) AS r, received_at, msg_id FROM v WHERE ok))
SELECT from_user_id, to_user_id, max(rating) FILTER (source = 'log') AS log_rating,
       max(rating) FILTER (source = 'csv') AS csv_rating, max(rating) FILTER (source = 'json') AS json_rating
FROM said WHERE age = 1 GROUP BY 1, 2 HAVING count(DISTINCT rating) > 1""")
