"""Labelled text folders: ``{train,test}/{pos,neg}/NAME.txt`` to the raw layer.

The input is a table of files with a relative ``path`` and the file bytes in
``content`` -- what ``read_text_folders`` builds from a folder tree with
Spark's ``binaryFile`` source, or a table that already stores the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A qualifying file: split folder, class folder, then NAME.txt.
QUALIFYING_PATH = r"^(train|test)/(pos|neg)/([^/]*)\.txt$"

RAW_COLUMNS = ["review_id", "text", "label", "source_file"]


def read_text_folders(spark: SparkSession, root: str) -> DataFrame:
    """Scan a folder tree of text files into ``(path, content, ...)`` rows.

    ``path`` is made relative to ``root``.  Spark's file sources skip empty
    files and names starting with '_' or '.', so such files yield no row.
    """
    root_path = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(root))
    relative = F.expr("substring(path, instr(path, '%s') + %d)"
                      % (root_path.replace("'", "\\'"), len(root_path)))
    return files.select(
        relative.alias("path"),
        F.col("content"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def ingest_labeled_text(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split qualifying files into raw-layer rows and a quarantine.

    Returns ``(raw, quarantine)``.  ``raw`` has one row per qualifying file
    whose bytes are valid UTF-8: ``review_id = SPLIT_CLASS_NAME``, the text
    exactly as decoded (a byte-order mark stays), label 1 for ``pos`` and 0
    for ``neg``, and the relative path.  Empty files are kept with text ''.
    ``quarantine`` holds qualifying files that are not valid UTF-8, with
    their path and a reason.  Files that do not qualify are ignored.
    """
    decoded = (files
               .select("path", "content")
               .where(F.col("path").rlike(QUALIFYING_PATH))
               .select(
                   F.col("path"),
                   F.regexp_extract("path", QUALIFYING_PATH, 1).alias("_split"),
                   F.regexp_extract("path", QUALIFYING_PATH, 2).alias("_class"),
                   F.regexp_extract("path", QUALIFYING_PATH, 3).alias("_name"),
                   F.col("content").cast("string").alias("_text"),
               )
               .withColumn("_valid", F.coalesce(F.expr("is_valid_utf8(_text)"), F.lit(False))))
    raw = (decoded.where("_valid")
           .select(
               F.concat_ws("_", "_split", "_class", "_name").alias("review_id"),
               F.col("_text").alias("text"),
               F.when(F.col("_class") == "pos", 1).otherwise(0).cast("int").alias("label"),
               F.col("path").alias("source_file")))
    quarantine = (decoded.where(~F.col("_valid"))
                  .select(F.col("path"),
                          F.when(F.col("_text").isNull(), "missing_content")
                          .otherwise("invalid_utf8").alias("reason")))
    return raw, quarantine
