"""Append-only response logs and the keyed archive of their latest payloads.

A log is a Parquet folder with the three required fields of
:data:`platewise.schemas.LOG_SCHEMA`. Each appended batch is written under its own
``batch=<id>`` folder with overwrite semantics, so a retried batch replaces itself instead
of adding its rows twice, while other batches stay untouched. The folder reads back as one
table (the ``batch`` partition column is dropped by :func:`read_log_table`).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal
from ..schemas import LOG_COLUMNS, LOG_SCHEMA
from ..session import run_folder
from .releases import Release, published
from .tables import path_exists


# Fetch times are written to JSON with all six fractional digits (the default keeps three).
_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_PAYLOAD_SCHEMA = "meta_osm_id bigint, response string, created_at timestamp_ntz"
#: Parts of each log's archive that are rewritten on their own.
BUCKETS = 32


class NullFieldError(ValueError):
    """A log row lacks one of its required fields."""


def ensure_response_log(spark: SparkSession, path: str) -> str:
    """Create an empty log at ``path`` if there is none; existing rows stay."""
    if not path_exists(spark, path):
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{path.rstrip('/')}/batch=init")
    return path


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a log written by :func:`append_responses` (or a plain Parquet log)."""
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def _check_no_nulls(batch: DataFrame) -> None:
    nulls = batch.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in LOG_COLUMNS]).first()
    bad = [c for c in LOG_COLUMNS if nulls[c]]
    if bad:
        raise NullFieldError(f"log rows with NULL {', '.join(bad)}")


def append_responses(spark: SparkSession, batch: DataFrame, path: str, batch_id: str | None = None,
                     fetched_at: dt.datetime | None = None, settled: bool = False) -> DataFrame:
    """Append ``(meta_osm_id, response[, created_at])`` rows to the log at ``path``.

    ``created_at`` defaults to ``fetched_at`` (UTC now). The batch is computed once, into a work
    folder: its rows may come from paid requests. ``settled`` rows are read from files as they are and
    need no such copy. Rows with a NULL field are refused before the
    log changes; there is no deduplication. Returns the appended rows as read back."""
    if "created_at" not in batch.columns:
        at = fetched_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch = batch.withColumn("created_at", ntz_literal(at))
    batch = batch.select(
        F.col("meta_osm_id").cast("bigint"), F.col("response").cast("string"),
        F.col("created_at").cast("timestamp_ntz"),
    )
    if not settled:
        answers = f"{run_folder(spark, 'answers')}/batch"
        batch.write.option("compression", "zstd").parquet(answers)
        batch = spark.read.parquet(answers)
    _check_no_nulls(batch)
    ensure_response_log(spark, path)
    target = f"{path.rstrip('/')}/batch={batch_id or uuid.uuid4().hex}"
    batch.write.mode("overwrite").option("compression", "zstd").parquet(target)
    return spark.read.parquet(target).select(*LOG_COLUMNS)


def latest_payloads(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per (log, meta_osm_id): the response and time of the key's latest row
    (greatest created_at, then greatest response text)."""
    union = None
    for name, log in logs.items():
        part = log.select(F.lit(name).alias("log"), *LOG_COLUMNS)
        union = part if union is None else union.unionByName(part)
    best = F.max_by(F.struct("response", "created_at"), F.struct("created_at", "response"))
    return union.groupBy("log", "meta_osm_id").agg(best.alias("_b")).select(
        "log", "meta_osm_id", F.col("_b.response").alias("response"), F.col("_b.created_at").alias("created_at"))


def latest_payloads_from(rows: DataFrame, *parts: str) -> DataFrame:
    """The latest row per log and venue id, with the columns ``parts`` that follow from these two."""
    best = F.max_by(F.struct("response", "created_at"), F.struct("created_at", "response"))
    return rows.groupBy("log", *parts, "meta_osm_id").agg(best.alias("_b")).select(
        "log", *parts, "meta_osm_id", F.col("_b.response").alias("response"), F.col("_b.created_at").alias("created_at"))


def _read_buckets(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Rows of the given buckets, named ``log.number``."""
    out = spark.createDataFrame([], f"log string, {_PAYLOAD_SCHEMA}")
    for name in sorted({bucket.split(".")[0] for bucket in folders}):
        paths = [path for bucket, path in sorted(folders.items()) if bucket.split(".")[0] == name]
        rows = spark.read.schema(_PAYLOAD_SCHEMA).option("timestampNTZFormat", _NTZ_FORMAT).json(paths)
        out = out.union(rows.select(F.lit(name).alias("log"), "*"))
    return out


def upsert_payloads(fresh: DataFrame, archive: str) -> None:
    """Bring the keyed archive up to date with ``fresh`` rows (``log`` and the log columns).

    Each log is kept as JSON lines in buckets by venue id, and only buckets with a fresh row are written
    anew; then all of them are switched at once. An entry changes only when a newer row arrived, so the
    order of rows and repeated upserts make no difference. One job at a time may write to an archive."""
    spark = fresh.sparkSession
    path = f"{run_folder(spark, 'payloads')}/fresh"
    bucket = F.pmod(F.xxhash64("meta_osm_id"), F.lit(BUCKETS))
    latest_payloads_from(fresh).withColumn("bucket", bucket).write.parquet(path)
    fresh = spark.read.parquet(path)
    touched = {f"{r.log}.{r.bucket}": r for r in fresh.select("log", "bucket").distinct().collect()}
    if not touched:
        return
    release = Release(spark, archive)
    before = _read_buckets(spark, {name: release.tables[name] for name in touched if name in release.tables})
    # Dealt by bucket, the rows serve both the choice of the latest and the files, and move once.
    rows = before.union(fresh.drop("bucket")).withColumn("bucket", bucket).repartition("log", "bucket")
    latest_payloads_from(rows, "bucket").write.partitionBy("log", "bucket").option("timestampNTZFormat", _NTZ_FORMAT).option("compression", "gzip").json(f"{release.folder}/payloads")
    for name, r in touched.items():
        release.tables[name] = f"{release.folder}/payloads/log={r.log}/bucket={r.bucket}"
    release.publish()


def upsert_payload_archive(spark: SparkSession, logs: dict[str, DataFrame], archive: str) -> DataFrame:
    """Upsert the rows of ``logs`` into the keyed archive and return the whole archive."""
    fresh = None
    for name, log in logs.items():
        part = log.select(F.lit(name).alias("log"), *LOG_COLUMNS)
        fresh = part if fresh is None else fresh.union(part)
    upsert_payloads(fresh, archive)
    return read_payload_archive(spark, archive)


def read_payload_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The latest payload per log and venue id. What is read does not grow with the number of upserts."""
    return _read_buckets(spark, published(spark, archive))
