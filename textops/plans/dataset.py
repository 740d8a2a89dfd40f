"""Dataset build: raw -> clean -> train-ready layers with a gate after each.

Each job reads the input tables from ``tables_dir`` and writes its layers,
quarantines and reports below ``job_dir(spark, tables_dir, <job>)``.  A
layer is written only after its validation aggregate passes, and every
write replaces the previous version, so reruns are idempotent.

The ``*_frame`` helpers build the same layers lazily (no writes) for
analytics that only read them.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textops.functions import text as T
from textops.operators import cleaning, quality, sampling
from textops.session import job_dir, table
from textops.sources import layers
from textops.sources.text_files import ingest_labeled_text

SEED = 42
TRAIN_READY_COLUMNS = [*cleaning.CLEAN_COLUMNS, "token_count"]


class EmptyInputError(ValueError):
    """No file qualified for the raw layer."""


# Lazy layer frames ---------------------------------------------------------

def raw_frame(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(raw layer, quarantine of undecodable files) from the ``text_files`` table."""
    return ingest_labeled_text(table(spark, tables_dir, "text_files"))


def clean_frames(raw: DataFrame) -> dict[str, DataFrame]:
    """The clean-layer stages: cleaned rows, tagged quarantine and the deduplicated layer."""
    rows = cleaning.clean_rows(raw)
    kept, tagged = cleaning.split_leftover_tags(rows)
    return {"rows": rows, "kept": kept, "quarantined": tagged, "layer": cleaning.clean_layer(raw)}


def train_ready_from_clean(clean: DataFrame, seed: int = SEED) -> DataFrame:
    """Stratified 80/10/10 split (overwriting the path split) and token counts."""
    split = sampling.stratified_split(clean, "label", "review_id", (0.8, 0.1, 0.1), seed)
    return split.withColumn("token_count", T.token_count("text_clean")).select(*TRAIN_READY_COLUMNS)


def train_ready_frame(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The train-ready layer built lazily from the input tables."""
    raw, _ = raw_frame(spark, tables_dir)
    return train_ready_from_clean(clean_frames(raw)["layer"], seed)


def clean_layer_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return clean_frames(raw)["layer"]


# Gated, persisted builds ---------------------------------------------------

class DatasetBuild:
    """Builds and gates the three layers of one input folder in order.

    Each layer is computed once and kept (memory, spilling to disk) while its
    validation aggregate runs; only a passing layer is written, replacing the
    previous version.  A failing layer stays available as ``pending[layer]``
    so that callers can report what it would have held.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, seed: int = SEED):
        self.spark = spark
        self.tables_dir = tables_dir
        self.seed = seed
        self.root = job_dir(spark, tables_dir, job)
        self.reports: dict[str, object] = {}
        self.pending: dict[str, DataFrame] = {}

    def uri(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _gate_and_write(self, df: DataFrame, layer: str, validator, partition_by=()) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.pending[layer] = df
        self.reports[layer] = quality.require(validator(df), layer)
        layers.write_layer(df, self.uri(layer), partition_by)
        df.unpersist()
        del self.pending[layer]
        return layers.read_layer(self.spark, self.uri(layer))

    def build_raw(self) -> DataFrame:
        files = table(self.spark, self.tables_dir, "text_files")
        raw, quarantine = ingest_labeled_text(files)
        layers.write_layer(quarantine, self.uri("quarantine_files"))
        raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
        if raw.isEmpty():
            self.pending["raw"] = raw
            raise EmptyInputError("no file qualifies as train|test/pos|neg/NAME.txt")
        return self._gate_and_write(raw, "raw", quality.validate_raw)

    def build_clean(self) -> DataFrame:
        raw = layers.read_layer(self.spark, self.uri("raw"))
        # Persisted, the cleaned text is a stored column: the checks below
        # read it instead of re-running the cleaning expression each.
        labelled = cleaning.labelled_clean_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
        kept, quarantined = cleaning.split_leftover_tags(labelled.where(cleaning.has_text()))
        layers.write_layer(quarantined, self.uri("quarantine_tags"))
        out = self._gate_and_write(cleaning.dedup_exact(kept, "text_clean", "source_file"), "clean",
                                   quality.validate_clean)
        self.reports["clean_counts"] = {
            "quarantined": self.spark.read.parquet(self.uri("quarantine_tags")).count(),
            "before_dedup": kept.count(), "after_dedup": out.count()}
        labelled.unpersist()
        return out

    def build_train_ready(self) -> DataFrame:
        clean = layers.read_layer(self.spark, self.uri("clean"))
        ready = train_ready_from_clean(clean, self.seed)
        out = self._gate_and_write(ready, "train_ready", quality.validate_train_ready, ["split"])
        return out.select(*TRAIN_READY_COLUMNS)

    def write_report(self, name: str, payload) -> None:
        """Write a small JSON report (check rows, counts) beside the layers."""
        text = json.dumps(payload, default=str, sort_keys=True)
        self.spark.createDataFrame([(text,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(self.uri(name))


def ingest_labeled_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw layer: gate with validate_raw and write it; undecodable files are quarantined."""
    build = DatasetBuild(spark, tables_dir, "ingest_labeled_text")
    return build.build_raw()


def build_clean_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean layer: cleaned, tag-quarantined, deduplicated and gated."""
    build = DatasetBuild(spark, tables_dir, "build_clean_layer")
    build.build_raw()
    out = build.build_clean()
    build.write_report("report", build.reports["clean_counts"])
    return out


def build_train_ready_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train-ready layer: stratified split and token counts, gated and
    written partitioned by split."""
    build = DatasetBuild(spark, tables_dir, "build_train_ready_layer")
    build.build_raw()
    build.build_clean()
    return build.build_train_ready()


def dataset_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three builds in order; one row per layer with rows and passed.

    A failed gate stops the run: that layer reports the rows it would have
    written and passed false; later layers report null rows.
    """
    build = DatasetBuild(spark, tables_dir, "dataset_build")
    result: list[tuple[str, int | None, bool]] = []
    steps = [("raw", build.build_raw), ("clean", build.build_clean),
             ("train_ready", build.build_train_ready)]
    failed = False
    for name, step in steps:
        if failed:
            result.append((name, None, False))
            continue
        try:
            df = step()
            result.append((name, df.count(), True))
        except (quality.ValidationError, EmptyInputError):
            failed = True
            result.append((name, build.pending[name].count(), False))
    build.write_report("run_report", {"layers": result})
    return spark.createDataFrame(result, "layer string, rows bigint, passed boolean")


def dataset_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the layers, then describe each one and write the manifest as JSON."""
    build = DatasetBuild(spark, tables_dir, "dataset_manifest")
    build.build_raw()
    build.build_clean()
    build.build_train_ready()
    uris = {"raw": build.uri("raw"), "clean": build.uri("clean"), "train_ready": build.uri("train_ready")}
    manifest = quality.dataset_manifest(spark, uris, SEED)
    manifest.coalesce(1).write.mode("overwrite").json(build.uri("manifest"))
    return spark.read.schema(quality.MANIFEST_SCHEMA).json(build.uri("manifest"))


def validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check of raw, clean-rows and train-ready layers."""
    raw, _ = raw_frame(spark, tables_dir)
    stages = clean_frames(raw)
    ready = train_ready_from_clean(stages["layer"])
    return quality.validation_report(raw, stages["rows"], ready)


def validate_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return quality.validate_raw(raw)


def validate_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return quality.validate_clean(cleaning.clean_rows(raw))


def validate_train_ready_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_train_ready(train_ready_frame(spark, tables_dir))


def profile_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the raw, clean and train-ready layers."""
    raw, _ = raw_frame(spark, tables_dir)
    clean = clean_frames(raw)["layer"]
    ready = train_ready_from_clean(clean)
    return (quality.profile_layer(raw, "raw")
            .unionByName(quality.profile_layer(clean, "clean"))
            .unionByName(quality.profile_layer(ready, "train_ready")))


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return raw.select("review_id", T.clean_text("text").alias("text_clean"))


def clean_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return cleaning.clean_rows(raw)


def dedup_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return cleaning.dedup_exact(cleaning.clean_rows(raw), "text_clean", "source_file")


def label_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return cleaning.label_conflicts(cleaning.clean_rows(raw))


def token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _ = raw_frame(spark, tables_dir)
    return raw.select("review_id", T.token_count("text").alias("tokens"))


def split_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.split_distribution(train_ready_frame(spark, tables_dir))


def label_token_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_token_stats(train_ready_frame(spark, tables_dir))


def stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_layer_frame(spark, tables_dir)
    return sampling.stratified_split(clean, "label", "review_id", (0.8, 0.1, 0.1), SEED) \
        .select("review_id", "label", "split")


def random_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_layer_frame(spark, tables_dir)
    return sampling.random_split(clean, "review_id", (0.8, 0.1, 0.1), SEED).select("review_id", "split")


def shard_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows in three seeded shards; writes the per-shard class counts."""
    train = train_ready_frame(spark, tables_dir).where(F.col("split") == "train")
    shards = sampling.shard_rows(train.select("review_id", "label"), 3, SEED)
    out_dir = job_dir(spark, tables_dir, "shard_rows")
    shards.write.mode("overwrite").parquet(f"{out_dir}/shards")
    shards = spark.read.parquet(f"{out_dir}/shards")
    (shards.groupBy("shard", "label").agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{out_dir}/shard_counts"))
    return shards.select("review_id", "label", "shard")


def quantile_slice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = (train_ready_frame(spark, tables_dir).where(F.col("split") == "test")
            .select("review_id", "token_count", "label"))
    return quantile_slices(test)


def quantile_slices(test: DataFrame, q: float = 0.25) -> DataFrame:
    """Both cohorts under the q-quantile of test token counts: 'strict' and 'inclusive'."""
    test = test.persist()
    strict = sampling.quantile_slice(test, "token_count", q, inclusive=False).withColumn("slice", F.lit("strict"))
    incl = sampling.quantile_slice(test, "token_count", q, inclusive=True).withColumn("slice", F.lit("inclusive"))
    return strict.unionByName(incl).select("slice", "review_id", "token_count", "label")


def stress_tiling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve cleaned copies of every raw row, written as Parquet."""
    raw, _ = raw_frame(spark, tables_dir)
    tiled = sampling.stress_tiling(raw, 12)
    out_dir = job_dir(spark, tables_dir, "stress_tiling")
    tiled.write.mode("overwrite").parquet(f"{out_dir}/tiled")
    written = spark.read.parquet(f"{out_dir}/tiled")
    report = written.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct(F.col("_metadata.file_path")).alias("files"))
    report.coalesce(1).write.mode("overwrite").json(f"{out_dir}/report")
    return written


def expand_templates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.expand_templates(table(spark, tables_dir, "templates"),
                                     table(spark, tables_dir, "template_slots"), 120)


# Reference SQL (DuckDB) ------------------------------------------------------
# The layers restated over the table text_files, for testing the jobs above.

LAYERS_SQL = r"""
WITH files AS (
  SELECT path, try(decode(content)) AS txt,
         regexp_extract(path, '^(train|test)/(pos|neg)/([^/]*)\.txt$', 1) AS sp,
         regexp_extract(path, '^(train|test)/(pos|neg)/([^/]*)\.txt$', 2) AS cls,
         regexp_extract(path, '^(train|test)/(pos|neg)/([^/]*)\.txt$', 3) AS stem
  FROM text_files
  WHERE regexp_full_match(path, '(train|test)/(pos|neg)/[^/]*\.txt')
), raw AS (
  SELECT sp || '_' || cls || '_' || stem AS review_id, txt AS text,
         CAST(CASE WHEN cls = 'pos' THEN 1 ELSE 0 END AS INTEGER) AS label, path AS source_file
  FROM files WHERE txt IS NOT NULL
), cleaned AS (
  SELECT *, trim(regexp_replace(regexp_replace(text, '<[^>]+>', ' ', 'g'),
                                '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS text_clean,
         split_part(source_file, '/', 1) AS split
  FROM raw
), clean_rows AS (
  SELECT * FROM cleaned WHERE label IN (0, 1) AND text_clean IS NOT NULL AND text_clean <> ''
), kept AS (
  SELECT * FROM clean_rows WHERE NOT regexp_matches(text_clean, '<[a-zA-Z/]')
), clean AS (
  SELECT review_id, text, label, source_file, text_clean, split
  FROM (SELECT *, row_number() OVER (PARTITION BY text_clean ORDER BY source_file) AS rn FROM kept)
  WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, review_id) AS rk,
         count(*) OVER (PARTITION BY label) AS n
  FROM (SELECT *, ('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT AS h FROM clean)
), train_ready AS (
  SELECT review_id, text, label, source_file, text_clean,
         CASE WHEN rk <= floor(0.8 * n) THEN 'train' WHEN rk <= floor(0.9 * n) THEN 'val' ELSE 'test' END AS split,
         CAST(len(regexp_extract_all(text_clean, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS token_count
  FROM ranked
)
"""

INGEST_LABELED_TEXT_SQL = LAYERS_SQL + "SELECT review_id, text, label, source_file FROM raw"
CLEAN_TEXT_SQL = LAYERS_SQL + "SELECT review_id, text_clean FROM cleaned"
CLEAN_ROWS_SQL = LAYERS_SQL + "SELECT review_id, text, label, source_file, text_clean, split FROM clean_rows"
DEDUP_EXACT_SQL = LAYERS_SQL + """
SELECT review_id, text, label, source_file, text_clean, split
FROM (SELECT *, row_number() OVER (PARTITION BY text_clean ORDER BY source_file) AS rn FROM clean_rows)
WHERE rn = 1"""
LABEL_CONFLICTS_SQL = LAYERS_SQL + """
SELECT text_clean, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
       min(source_file) AS kept_source, arg_min(label, source_file) AS kept_label
FROM clean_rows GROUP BY text_clean HAVING min(label) <> max(label)"""
BUILD_CLEAN_LAYER_SQL = LAYERS_SQL + "SELECT * FROM clean"
BUILD_TRAIN_READY_LAYER_SQL = LAYERS_SQL + "SELECT * FROM train_ready"
TOKEN_COUNT_SQL = LAYERS_SQL + r"""
SELECT review_id, CAST(len(regexp_extract_all(text, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS tokens
FROM raw"""
SPLIT_DISTRIBUTION_SQL = LAYERS_SQL + """
SELECT split, label, CAST(count(*) AS BIGINT) AS rows FROM train_ready GROUP BY split, label"""
LABEL_TOKEN_STATS_SQL = LAYERS_SQL + """
SELECT label, avg(token_count) AS mean_tokens, CAST(count(*) AS BIGINT) AS rows FROM train_ready GROUP BY label"""
STRATIFIED_SPLIT_SQL = LAYERS_SQL + "SELECT review_id, label, split FROM train_ready"
RANDOM_SPLIT_SQL = LAYERS_SQL + """
SELECT review_id,
       CASE WHEN h / 4294967296.0 < 0.8 THEN 'train' WHEN h / 4294967296.0 < 0.9 THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, ('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT AS h FROM clean)"""
DATASET_BUILD_SQL = LAYERS_SQL + """
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS rows, true AS passed FROM raw
UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT), true FROM clean
UNION ALL SELECT 'train_ready', CAST(count(*) AS BIGINT), true FROM train_ready"""
QUANTILE_SLICE_SQL = LAYERS_SQL + """
, test AS (SELECT review_id, token_count, label FROM train_ready WHERE split = 'test')
, q AS (SELECT quantile_cont(token_count, 0.25) AS q FROM test)
SELECT 'strict' AS slice, review_id, token_count, label FROM test, q WHERE token_count < q.q
UNION ALL
SELECT 'inclusive', review_id, token_count, label FROM test, q WHERE token_count <= q.q"""
SHARD_ROWS_SQL = LAYERS_SQL + """
SELECT review_id, label,
       CAST((row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT, review_id) - 1) % 3
            AS INTEGER) AS shard
FROM train_ready WHERE split = 'train'"""
VALIDATE_RAW_SQL = LAYERS_SQL + """
SELECT 'columns_present' AS "check", CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL SELECT 'label_valid', CAST(count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS BIGINT),
                 count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) = 0 FROM raw
UNION ALL SELECT 'not_empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT), count(*) > 0 FROM raw"""
VALIDATE_CLEAN_SQL = LAYERS_SQL + """
SELECT 'columns_present' AS "check", CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL SELECT 'text_not_null', CAST(count(*) FILTER (WHERE text_clean IS NULL) AS BIGINT),
                 count(*) FILTER (WHERE text_clean IS NULL) = 0 FROM clean_rows
UNION ALL SELECT 'text_not_empty', CAST(count(*) FILTER (WHERE text_clean = '') AS BIGINT),
                 count(*) FILTER (WHERE text_clean = '') = 0 FROM clean_rows
UNION ALL SELECT 'no_html', CAST(count(*) FILTER (WHERE regexp_matches(text_clean, '<[a-zA-Z/]')) AS BIGINT),
                 count(*) FILTER (WHERE regexp_matches(text_clean, '<[a-zA-Z/]')) = 0 FROM clean_rows"""
OVERSAMPLE_UNION_SQL = LAYERS_SQL + """
SELECT review_id AS row_id, 1 AS copy, text_clean AS text, label FROM train_ready WHERE split = 'train'
UNION ALL
SELECT 'domain_' || CAST(d.ordinal AS VARCHAR), CAST(c.copy AS INTEGER), d.text, d.label
FROM domain_sentences d, range(1, 101) c(copy) WHERE d.kind = 'domain'"""

VALIDATE_TRAIN_READY_SQL = LAYERS_SQL + """
SELECT 'columns_present' AS "check", CAST(0 AS BIGINT) AS violations, true AS passed
UNION ALL
SELECT 'splits_equal', CAST(v AS BIGINT), v = 0
FROM (SELECT (CASE WHEN count(*) FILTER (WHERE split = 'train') = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN count(*) FILTER (WHERE split = 'val') = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN count(*) FILTER (WHERE split = 'test') = 0 THEN 1 ELSE 0 END)
           + count(DISTINCT split) FILTER (WHERE split NOT IN ('train', 'val', 'test'))
           + (CASE WHEN count(*) FILTER (WHERE split IS NULL) > 0 THEN 1 ELSE 0 END) AS v
      FROM train_ready)"""
VALIDATION_REPORT_SQL = LAYERS_SQL + """
, raw_checks AS (
  SELECT 'columns_present' AS "check", 0 AS v
  UNION ALL SELECT 'label_valid', count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) FROM raw
  UNION ALL SELECT 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM raw
), clean_checks AS (
  SELECT 'columns_present' AS "check", 0 AS v
  UNION ALL SELECT 'text_not_null', count(*) FILTER (WHERE text_clean IS NULL) FROM clean_rows
  UNION ALL SELECT 'text_not_empty', count(*) FILTER (WHERE text_clean = '') FROM clean_rows
  UNION ALL SELECT 'no_html', count(*) FILTER (WHERE regexp_matches(text_clean, '<[a-zA-Z/]')) FROM clean_rows
), ready_checks AS (
  SELECT 'columns_present' AS "check", 0 AS v
  UNION ALL
  SELECT 'splits_equal', (CASE WHEN count(*) FILTER (WHERE split = 'train') = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN count(*) FILTER (WHERE split = 'val') = 0 THEN 1 ELSE 0 END)
           + (CASE WHEN count(*) FILTER (WHERE split = 'test') = 0 THEN 1 ELSE 0 END)
           + count(DISTINCT split) FILTER (WHERE split NOT IN ('train', 'val', 'test'))
           + (CASE WHEN count(*) FILTER (WHERE split IS NULL) > 0 THEN 1 ELSE 0 END)
  FROM train_ready
)
SELECT 'raw' AS layer, "check", 'error' AS severity, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM raw_checks
UNION ALL SELECT 'clean', "check", 'error', CAST(v AS BIGINT), v = 0 FROM clean_checks
UNION ALL SELECT 'train_ready', "check", 'error', CAST(v AS BIGINT), v = 0 FROM ready_checks"""


def _profile_sql(layer: str, source: str, tokens: str) -> str:
    return f"""
SELECT '{layer}' AS layer, CAST(count(*) AS BIGINT) AS rows,
       (SELECT map_from_entries(list({{'k': CAST(label AS VARCHAR), 'v': CAST(n AS BIGINT)}} ORDER BY label))
        FROM (SELECT label, count(*) AS n FROM {source} WHERE label IS NOT NULL GROUP BY label)) AS label_dist,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE round(min(n) / max(n), 3) END
        FROM (SELECT label, count(*) AS n FROM {source} WHERE label IS NOT NULL GROUP BY label)) AS balance_ratio,
       CAST(min({tokens}) AS INTEGER) AS tok_min, CAST(trunc(quantile_cont({tokens}, 0.5)) AS INTEGER) AS tok_median,
       round(avg({tokens}), 1) AS tok_mean, CAST(max({tokens}) AS INTEGER) AS tok_max
FROM {source}"""


_RAW_TOKENS = r"len(regexp_extract_all(text, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))"
_CLEAN_TOKENS = r"len(regexp_extract_all(text_clean, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))"
PROFILE_LAYER_SQL = (LAYERS_SQL + _profile_sql("raw", "raw", _RAW_TOKENS)
                     + "\nUNION ALL" + _profile_sql("clean", "clean", _CLEAN_TOKENS)
                     + "\nUNION ALL" + _profile_sql("train_ready", "train_ready", "token_count"))

STRESS_TILING_SQL = LAYERS_SQL + """
SELECT review_id, CAST(c.copy AS INTEGER) AS copy, label, split, text_clean
FROM cleaned, range(1, 13) c(copy) WHERE label IN (0, 1) AND text_clean <> ''"""

EXPAND_TEMPLATES_SQL = """
WITH p AS (SELECT ordinal, value FROM template_slots WHERE slot = 'p'),
     s AS (SELECT ordinal, value FROM template_slots WHERE slot = 's'),
     m AS (SELECT ordinal, value FROM template_slots WHERE slot = 'm'),
combos AS (
  SELECT t.ordinal AS t_ord, p.ordinal AS p_ord, s.ordinal AS s_ord, m.ordinal AS m_ord,
         replace(replace(replace(t.template, '{p}', p.value), '{s}', s.value), '{m}', m.value) AS sentence
  FROM templates t, p, s, m
), firsts AS (
  SELECT sentence, min((t_ord, p_ord, s_ord, m_ord)) AS k, arg_min(t_ord, (t_ord, p_ord, s_ord, m_ord)) AS template_ordinal
  FROM combos GROUP BY sentence
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, sentence, CAST(template_ordinal AS INTEGER) AS template_ordinal
FROM (SELECT * FROM firsts ORDER BY k LIMIT 120)"""
