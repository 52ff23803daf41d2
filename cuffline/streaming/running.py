"""Sources and triggers for the streaming jobs.

Each job is an unstarted writer with a checkpoint in the warehouse. `start` runs it indefinitely;
`run_available_now` processes all available data and stops, for use in scheduled runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cuffline.schema import Extract, build_string_schema
from cuffline.session import get_listing_settings, get_parallelism, preferring
from cuffline.sources.warehouse import Warehouse

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

# Late data is never dropped, so state grows without bound and must be kept off the JVM heap.
ROCKSDB_STATE_CONFIG = {
    STATE_PROVIDER_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files over a week older than the newest, which could skip moved files.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession, input_dir: str, extract: Extract, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream of raw rows."""
    reader = spark.readStream.schema(build_string_schema(extract.columns)).options(
        **MAX_FILE_AGE_OPTIONS
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def create_checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Create a stream writer that resumes from the named checkpoint in the warehouse."""
    return df.writeStream.option(
        "checkpointLocation", warehouse.path("checkpoints", name)
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, using the RocksDB state store unless the session configures another.

    A query copies the session config when it starts, so the original config is then restored.
    """
    shuffle_config = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    with preferring(spark, ROCKSDB_STATE_CONFIG | shuffle_config):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Process all data that has arrived since the last run, and return the stopped query."""
    with preferring(spark, get_listing_settings(spark)):
        query = start(spark, writer.trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return query
