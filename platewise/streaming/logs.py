"""Streaming views of the response logs: the latest payload per key, and monthly usage.

Both jobs read the three logs as append-only file streams. A restart from the checkpoint neither loses nor
double-counts rows, and rows may arrive arbitrarily late.

The payload archive is upserted by micro-batch (see :func:`platewise.sources.logs.upsert_payloads`).
Monthly usage keeps a running count per log, month and venue id in the state store; each micro-batch
writes the counts it changed to ``<target>/changes/batch=<id>`` with overwrite semantics, so a replayed
batch replaces its own output, and readers take the last count of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import month_start_of
from ..schemas import LOG_SCHEMA
from ..sources.logs import read_payload_archive, upsert_payloads

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """An append-only stream of log rows from the Parquet files of a folder. A pattern as ``path`` may also
    stand for a single file."""
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, stream in streams.items():
        part = stream.select(F.lit(name).alias("log"), "meta_osm_id", "response", "created_at")
        out = part if out is None else out.unionByName(part)
    return out


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _write_changes(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/changes/batch={batch_id:012d}")

    return write


def start_payload_archive(spark: SparkSession, streams: dict[str, DataFrame], target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert the rows of each micro-batch into the keyed archive that the batch jobs keep as well.

    The archive itself is the state: a late row never replaces a newer one, and a batch that runs again
    after a stop changes nothing."""
    writer = tagged_union(streams).writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: upsert_payloads(batch, target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_monthly_usage(spark: SparkSession, streams: dict[str, DataFrame], target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Count rows per (log, calendar month, venue id) as the streams arrive; the state holds
    one running count per key, and each batch emits the keys it changed."""
    _use_rocksdb(spark)
    counted = tagged_union(streams).groupBy(
        "log", month_start_of("created_at").alias("month_start"), "meta_osm_id"
    ).agg(F.count(F.lit(1)).alias("rows"))
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _write_changes(target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_usage(spark: SparkSession, target: str) -> DataFrame:
    """Per log and month: distinct venue ids and logged rows, from the latest running count
    of each (log, month, id)."""
    changes = spark.read.parquet(f"{target}/changes")
    per_key = changes.groupBy("log", "month_start", "meta_osm_id").agg(F.max("rows").alias("rows"))
    return per_key.groupBy("log", "month_start").agg(
        F.count("meta_osm_id").cast("bigint").alias("distinct_keys"), F.sum("rows").cast("bigint").alias("log_rows"))
