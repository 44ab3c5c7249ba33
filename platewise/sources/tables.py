"""Reading the raw input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INSPECTION_COLUMNS, LOG_SCHEMA, VENUE_COLUMNS

REQUIRED_COLUMNS = {"venues": VENUE_COLUMNS, "inspections": INSPECTION_COLUMNS}


class MissingColumnsError(ValueError):
    """A snapshot lacks columns the jobs need."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet snapshot with the schema stored in its footer."""
    return spark.read.parquet(path)


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    """Fail, before anything is written, when a column is missing; keep the given order."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns: {', '.join(missing)}")
    return df.select(*columns)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw venues or inspections from ``root/<name>.parquet``, checked and in column order."""
    return require_columns(scan_snapshot(spark, table_path(root, name)), REQUIRED_COLUMNS[name], name)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly over the tasks of a shuffle, before they are cleaned.

    A snapshot is one export, often a single row group that only one task can read, and cleaning a row
    costs many times what moving it does. Only the columns used later are moved."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def file_system(spark: SparkSession, path: str):
    """The file system that a path names, or the default one if it names none, and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A response log. A missing one is an error: read as empty, it would let every venue be
    looked up, and paid for, again."""
    return spark.read.parquet(path).select(*[f.name for f in LOG_SCHEMA.fields])


def read_logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The places, search and details logs of a data folder."""
    return {name: read_log(spark, table_path(root, f"{name}_log")) for name in ("places", "search", "details")}
