"""Scoring jobs over incoming requests: validation, keyword tagging,
sentiment from the main and fallback scorers, and their agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.functions.times import utc_day
from textops.operators import scoring as SC
from textops.plans.training import NB_MODEL_SQL, margin_sql, naive_bayes_model
from textops.session import job_dir, table
from textops.sources.weights import export_weights, load_ngram_max, load_weights

CONTRACT_LABELS = ("positief", "negatief")


def call_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "call_requests")


def keyword_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "keyword_dictionary")


def validate_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = SC.distinct_requests(call_requests(spark, tables_dir))
    return SC.validate_requests(reqs).select("request_id", "site", "received_at", "text", "valid", "reason")


def tag_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = SC.distinct_requests(call_requests(spark, tables_dir))
    tagged = SC.tag_keywords(reqs, keyword_dictionary(spark, tables_dir), "text", "keywords")
    return tagged.select("request_id", "keywords")


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = SC.validate_requests(SC.distinct_requests(call_requests(spark, tables_dir)))
    return reqs.where("valid").drop("valid", "reason")


def predict_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, weights = naive_bayes_model(spark, tables_dir)
    scored = SC.predict_sentiment(valid_requests(spark, tables_dir), weights, "text", "request_id", 2)
    return scored.select("request_id", "sentiment", "confidence")


def fallback_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, weights = naive_bayes_model(spark, tables_dir)
    scored = SC.fallback_score(valid_requests(spark, tables_dir), weights, "text", "request_id")
    return scored.select("request_id", "sentiment", "confidence")


def production_model(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, int]:
    """Export the naive Bayes model and load it back as the scorer's model."""
    _, weights = naive_bayes_model(spark, tables_dir)
    uri = f"{job_dir(spark, tables_dir, job)}/model"
    export_weights(weights, uri, ngram_max=2)
    return load_weights(spark, uri).persist(), load_ngram_max(spark, uri)


def analyze_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, score and tag requests; write the scored log and the rejects."""
    weights, ngram_max = production_model(spark, tables_dir, "analyze_requests")
    scored, rejects = SC.analyze(call_requests(spark, tables_dir), weights,
                                 keyword_dictionary(spark, tables_dir), "request_id", "text", ngram_max)
    out = job_dir(spark, tables_dir, "analyze_requests")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    (scored.select("request_id", "site", "received_at", "sentiment", "confidence", "keywords")
     .write.mode("overwrite").parquet(f"{out}/scored"))
    return spark.read.parquet(f"{out}/scored")


def scorer_agreement(main: DataFrame, fallback: DataFrame) -> DataFrame:
    """Rows where the main response breaks the contract or the scorers disagree."""
    f = fallback.select("request_id", F.col("sentiment").alias("fallback_sentiment"),
                        F.col("confidence").alias("fallback_confidence"))
    joined = (main.select("request_id", F.col("sentiment").alias("main_sentiment"),
                          F.col("confidence").alias("main_confidence"), "keywords")
              .join(f, "request_id", "left"))
    contract_ok = (F.col("main_sentiment").isin(*CONTRACT_LABELS)
                   & F.col("main_confidence").isNotNull()
                   & F.col("main_confidence").between(0.5, 1.0)
                   & F.col("keywords").isNotNull())
    agree = F.coalesce(F.col("main_sentiment") == F.col("fallback_sentiment"), F.lit(False))
    flagged = joined.withColumn("contract_ok", F.coalesce(contract_ok, F.lit(False))).withColumn("agree", agree)
    return (flagged.where(~F.col("contract_ok") | ~F.col("agree"))
            .select("request_id", "main_sentiment", "main_confidence", "fallback_sentiment",
                    "fallback_confidence", "contract_ok", "agree"))


def scorer_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract violations and main/fallback disagreements, with counts written beside."""
    weights, ngram_max = production_model(spark, tables_dir, "scorer_agreement")
    main, _ = SC.analyze(call_requests(spark, tables_dir), weights, keyword_dictionary(spark, tables_dir),
                         "request_id", "text", ngram_max)
    fallback = SC.fallback_score(valid_requests(spark, tables_dir), weights, "text", "request_id")
    flagged = scorer_agreement(main, fallback).persist()
    counts = flagged.agg(F.count_if(~F.col("contract_ok")).alias("violations"),
                         F.count_if(~F.col("agree")).alias("disagreements"))
    counts.coalesce(1).write.mode("overwrite").json(f"{job_dir(spark, tables_dir, 'scorer_agreement')}/counts")
    return flagged


# Service logs ---------------------------------------------------------------

def parse_log_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events from the JSON log lines; events are written partitioned by
    UTC day and invalid lines to a quarantine."""
    from textops.sources.log_events import parse_log_lines
    events, quarantine = parse_log_lines(table(spark, tables_dir, "service_logs"))
    out = job_dir(spark, tables_dir, "parse_log_events")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    (events.withColumn("day", utc_day("ts"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{out}/events"))
    return spark.read.parquet(f"{out}/events").select("file", "line_no", "ts", "level", "logger",
                                                      "message", "exc")


def error_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from textops.sources.log_events import error_digest, parse_log_lines
    events, _ = parse_log_lines(table(spark, tables_dir, "service_logs"))
    return error_digest(events)


def write_log_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events written back as JSON lines (text files)."""
    from textops.sources.log_events import format_log_events, parse_log_lines
    events, _ = parse_log_lines(table(spark, tables_dir, "service_logs"))
    lines = format_log_events(events).persist()
    out = job_dir(spark, tables_dir, "write_log_events")
    lines.select("line").write.mode("overwrite").text(f"{out}/lines")
    return lines


# Reference SQL (DuckDB) ------------------------------------------------------
# Request validation and keyword tagging over call_requests, for testing.

VALIDATE_REQUESTS_SQL = """
SELECT request_id, site, timezone('UTC', received_at) AS received_at, text,
       CASE WHEN text IS NULL THEN false WHEN length(text) < 1 OR length(text) > 10000 THEN false ELSE true END AS valid,
       CASE WHEN text IS NULL THEN 'missing' WHEN length(text) < 1 THEN 'too_short'
            WHEN length(text) > 10000 THEN 'too_long' END AS reason
FROM (SELECT DISTINCT request_id, site, received_at, channel, text FROM call_requests)"""

TAG_KEYWORDS_SQL = """
WITH r AS (SELECT DISTINCT request_id, text FROM call_requests)
SELECT r.request_id,
       coalesce(list({'text': d.phrase, 'type': d.category} ORDER BY d.ordinal) FILTER (WHERE d.phrase IS NOT NULL),
                CAST([] AS STRUCT(text VARCHAR, type VARCHAR)[])) AS keywords
FROM r LEFT JOIN keyword_dictionary d ON contains(lower(coalesce(r.text, '')), d.phrase)
GROUP BY r.request_id"""

# Sentiment of valid requests with the naive Bayes model restated in SQL.

VALID_REQUESTS_SQL = """
, reqs AS (SELECT DISTINCT request_id, site, received_at, channel, text FROM call_requests)
, valid AS (SELECT * FROM reqs WHERE text IS NOT NULL AND length(text) BETWEEN 1 AND 10000)"""

PREDICT_SENTIMENT_SQL = NB_MODEL_SQL + VALID_REQUESTS_SQL + margin_sql("valid", "request_id", "text", "rm") + """
SELECT v.request_id, CASE WHEN 1 / (1 + exp(-rm.m)) > 0.5 THEN 'positief' ELSE 'negatief' END AS sentiment,
       round(greatest(1 / (1 + exp(-rm.m)), 1 - 1 / (1 + exp(-rm.m))), 3) AS confidence
FROM valid v JOIN rm ON rm.id = v.request_id"""

FALLBACK_SCORE_SQL = NB_MODEL_SQL + VALID_REQUESTS_SQL + """
, ftok AS (SELECT request_id, regexp_extract_all(lower(text), '[a-z\\x{e0}-\\x{17e}'']+') AS t FROM valid)
, fsum AS (
  SELECT request_id, sum(nb.idf * nb.coef) AS s
  FROM (SELECT request_id, unnest(t) AS term FROM ftok) x JOIN nb USING (term) GROUP BY request_id
), fm AS (
  SELECT f.request_id, CASE WHEN len(f.t) > 0
           THEN (SELECT max(bias) FROM nb) + coalesce(fsum.s, 0.0) / len(f.t) END AS m
  FROM ftok f LEFT JOIN fsum USING (request_id)
)
SELECT request_id, CASE WHEN m IS NULL THEN NULL WHEN 1 / (1 + exp(-m)) > 0.5 THEN 'positief' ELSE 'negatief' END AS sentiment,
       greatest(1 / (1 + exp(-m)), 1 - 1 / (1 + exp(-m))) AS confidence
FROM fm"""

ANALYZE_REQUESTS_SQL = NB_MODEL_SQL + VALID_REQUESTS_SQL + margin_sql("valid", "request_id", "text", "rm") + """
, kw AS (
  SELECT v.request_id,
         coalesce(list({'text': d.phrase, 'type': d.category} ORDER BY d.ordinal) FILTER (WHERE d.phrase IS NOT NULL),
                  CAST([] AS STRUCT(text VARCHAR, type VARCHAR)[])) AS keywords
  FROM valid v LEFT JOIN keyword_dictionary d ON contains(lower(v.text), d.phrase) GROUP BY v.request_id
)
SELECT v.request_id, v.site, timezone('UTC', v.received_at) AS received_at,
       CASE WHEN 1 / (1 + exp(-rm.m)) > 0.5 THEN 'positief' ELSE 'negatief' END AS sentiment,
       round(greatest(1 / (1 + exp(-rm.m)), 1 - 1 / (1 + exp(-rm.m))), 3) AS confidence, kw.keywords
FROM valid v JOIN rm ON rm.id = v.request_id JOIN kw USING (request_id)"""
STREAM_ANALYZE_REQUESTS_SQL = ANALYZE_REQUESTS_SQL


def keyword_trends(scored: DataFrame, key: str = "site", time_col: str = "received_at") -> DataFrame:
    """Per key, UTC day and keyword category: scored requests mentioning at least
    one phrase of the category, and how many of those were scored negative."""
    cats = scored.select(key, utc_day(time_col).alias("day"), "sentiment",
                         F.explode(F.array_distinct(F.transform("keywords", lambda k: k["type"]))).alias("category"))
    return (cats.groupBy(key, "day", "category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.count_if(F.col("sentiment") == "negatief").cast("bigint").alias("negative")))


def keyword_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily keyword-category mentions per site over the scored requests."""
    weights, ngram_max = production_model(spark, tables_dir, "keyword_trends")
    scored, _ = SC.analyze(call_requests(spark, tables_dir), weights, keyword_dictionary(spark, tables_dir),
                           "request_id", "text", ngram_max)
    return keyword_trends(scored)


KEYWORD_TRENDS_SQL = NB_MODEL_SQL + VALID_REQUESTS_SQL + margin_sql("valid", "request_id", "text", "rm") + """
, hits AS (
  SELECT DISTINCT v.request_id, v.site, CAST(timezone('UTC', v.received_at) AS DATE) AS day, d.category,
         CASE WHEN 1 / (1 + exp(-rm.m)) > 0.5 THEN 'positief' ELSE 'negatief' END AS sentiment
  FROM valid v JOIN rm ON rm.id = v.request_id JOIN keyword_dictionary d ON contains(lower(v.text), d.phrase)
)
SELECT site, day, category, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE sentiment = 'negatief') AS BIGINT) AS negative
FROM hits GROUP BY site, day, category"""

# Log lines to events (DuckDB JSON functions), for testing the parser.
PARSE_LOG_EVENTS_SQL = r"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM service_logs)
, j AS (
  SELECT file, line_no, line,
         CASE WHEN line IS NOT NULL AND trim(line) <> '' AND json_valid(line) THEN line END AS js
  FROM l
), ok AS (
  SELECT file, line_no, js, js ->> '$.ts' AS ts_raw FROM j
  WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'
    AND json_type(js, '$.ts') = 'VARCHAR' AND json_type(js, '$.level') = 'VARCHAR'
    AND json_type(js, '$.logger') = 'VARCHAR' AND json_type(js, '$.message') = 'VARCHAR'
)
SELECT file, line_no, TRY_CAST(regexp_replace(ts_raw, 'Z$', '') AS TIMESTAMP) AS ts,
       upper(js ->> '$.level') AS level, js ->> '$.logger' AS logger, js ->> '$.message' AS message,
       CASE WHEN json_type(js, '$.exc') = 'VARCHAR' THEN js ->> '$.exc' END AS exc
FROM ok
WHERE regexp_full_match(ts_raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
  AND TRY_CAST(regexp_replace(ts_raw, 'Z$', '') AS TIMESTAMP) IS NOT NULL"""
ERROR_DIGEST_SQL = "WITH ev AS (" + PARSE_LOG_EVENTS_SQL + r""")
SELECT logger, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern,
       regexp_replace(coalesce(list_filter(string_split(exc, chr(10)), lambda x: trim(x) <> '')[-1], ''),
                      '[0-9]+', '#', 'g') AS exception,
       count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM ev WHERE level IN ('ERROR', 'CRITICAL') GROUP BY ALL"""
STREAM_LOG_EVENTS_SQL = PARSE_LOG_EVENTS_SQL
