"""Run records: an append-only table of training runs.

Each run is one row: experiment, run id, name, time, and its parameters and
metrics as maps.  ``latest_runs`` lists the run count and the newest k runs
of each experiment with a per-experiment window limited to k rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as Tp

RUN_SCHEMA = Tp.StructType([
    Tp.StructField("experiment", Tp.StringType()),
    Tp.StructField("run_id", Tp.StringType()),
    Tp.StructField("run_name", Tp.StringType()),
    Tp.StructField("ts", Tp.TimestampType()),
    Tp.StructField("params", Tp.MapType(Tp.StringType(), Tp.StringType())),
    Tp.StructField("metrics", Tp.MapType(Tp.StringType(), Tp.DoubleType())),
])


def run_record(spark: SparkSession, experiment: str, name: str, params: Mapping[str, object],
               metrics: Mapping[str, float | None]) -> DataFrame:
    """A one-row run record."""
    row = (experiment, uuid.uuid4().hex, name, dt.datetime.now(dt.timezone.utc),
           {k: str(v) for k, v in params.items()},
           {k: (float(v) if v is not None else None) for k, v in metrics.items()})
    return spark.createDataFrame([row], RUN_SCHEMA)


def append_runs(runs: DataFrame, uri: str) -> None:
    """Append run records to the run table at ``uri``."""
    runs.select(*RUN_SCHEMA.fieldNames()).write.mode("append").parquet(uri)


def read_runs(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(RUN_SCHEMA).parquet(uri)


def latest_runs(runs: DataFrame, k: int = 5, experiment: str | None = None) -> DataFrame:
    """Run count and the newest k runs per experiment (rank 1 = newest)."""
    if experiment is not None:
        runs = runs.where(F.col("experiment") == experiment)
    newest = Window.partitionBy("experiment").orderBy(F.col("ts").desc(), F.col("run_id"))
    counts = runs.groupBy("experiment").agg(F.count(F.lit(1)).alias("run_count"))
    top = (runs.withColumn("rank", F.row_number().over(newest))
           .where(F.col("rank") <= k))
    return (top.join(counts, "experiment")
            .select("experiment", "run_count", F.col("rank").cast("int"), "run_id", "run_name", "ts",
                    "params", "metrics"))
