"""Intermediate tables written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder
from ..sources.tables import file_system


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return the copy: later steps
    neither compute it again nor depend on the executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*copies: DataFrame) -> None:
    """Delete copies made by :func:`stored` in this run, once nothing reads them any more."""
    for df in copies:
        files = df.inputFiles()
        if files:
            fs, folder = file_system(df.sparkSession, files[0].rsplit("/", 1)[0])
            fs.delete(folder, True)
