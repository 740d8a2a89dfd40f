"""Shared pieces of the streaming jobs.

Every job reads a folder of Parquet files as a file stream, keeps its
progress (and any state) in a checkpoint folder, and writes either through
Spark's exactly-once file sink or through ``foreachBatch`` writes keyed by
the batch id, so that a batch replayed after a failure overwrites its own
output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Tp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    checkpoint folder) unless the session names a provider other than the
    default, so that deduplication and monitor state larger than executor
    memory still fits.
    A query must restart with the provider it started with, so every job
    calls this before it starts."""
    if not spark.conf.get(PROVIDER_CONF, None) or \
            spark.conf.get(PROVIDER_CONF).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, source_dir: str, schema: Tp.StructType | str,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir`` (oldest first)."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_path(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it makes a replay idempotent."""
    return f"{root}/batch_id={batch_id}"


def triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Drain what has arrived and stop, or look for new files every 10 seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, root: str, schema: Tp.StructType) -> DataFrame:
    """All batch folders of a ``foreachBatch`` sink as one table."""
    return spark.read.schema(schema).parquet(root)


class BatchTable:
    """A small table that each batch of a stream replaces.

    A batch reads the version that the batch before it left and writes its own,
    so a batch that is replayed after a failure starts from the same rows.
    Versions that no replay can need are removed if this run wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema
        self.written: set[int] = set()

    def at(self, batch_id: int) -> DataFrame:
        """The version that a batch wrote."""
        return self.spark.read.schema(self.schema).parquet(batch_path(self.root, batch_id))

    def before(self, batch_id: int) -> DataFrame:
        """The version that a batch starts from; the first one starts from no rows."""
        return self.at(batch_id - 1) if batch_id else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_path(self.root, batch_id))
        self.written.add(batch_id)
        if batch_id - 2 in self.written:
            self.written.remove(batch_id - 2)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(batch_path(self.root, batch_id - 2))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def newest(self) -> tuple[int, DataFrame]:
        """The last batch that left rows, and its version."""
        batch_id = self.spark.read.parquet(self.root).agg(F.max("batch_id")).first()[0]
        return batch_id, self.at(batch_id)
