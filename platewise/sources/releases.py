"""Named relations that change together.

A run writes every relation to a folder of its own and can read it back by name. Other jobs see nothing
of it until the run publishes: one small numbered file then names the folder of each relation. Readers
follow the file with the highest number, so they see all relations of one run, and a run that stops
half-way leaves those of the run before it. Folders of earlier runs stay readable for jobs that have
begun with them; whoever owns ``home`` decides when to remove them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from .tables import file_system


class PublishedMeanwhileError(RuntimeError):
    """Another run has published relations since this one began."""


def _names(spark: SparkSession, home: str) -> tuple[int, dict[str, str]]:
    """Number of the last release and its relations with their folders."""
    fs, folder = file_system(spark, f"{home}/releases")
    found = sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []
    found = [name for name in found if name.endswith(".json")]
    if not found:
        return 0, {}
    stream = fs.open(file_system(spark, f"{home}/releases/{found[-1]}")[1])
    try:
        return int(found[-1].removesuffix(".json")), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def published(spark: SparkSession, home: str) -> dict[str, str]:
    """The folder of each published relation, by ``layer.name``."""
    return _names(spark, home.rstrip("/"))[1]


def read_relation(spark: SparkSession, home: str, name: str) -> DataFrame:
    """The relation ``layer.name`` as last published."""
    return spark.read.parquet(published(spark, home)[name])


class Release:
    """The relations that one run builds. Those it doesn't write stay as they were."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home.rstrip("/")
        self.last, self.tables = _names(spark, self.home)
        self.folder = f"{self.home}/runs/{uuid.uuid4().hex}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a relation of this run and read it back, so nothing after it computes it again."""
        path = f"{self.folder}/{name.replace('.', '/')}"
        rows.write.parquet(path)
        self.tables[name] = path
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.tables[name])

    def publish(self) -> None:
        """Let readers see all relations of this run at once."""
        target = f"{self.home}/releases/{self.last + 1:09d}.json"
        fs, written = file_system(self.spark, f"{self.folder}/names.json")
        out = fs.create(written)
        try:
            out.write(bytearray(json.dumps(self.tables).encode()))
        finally:
            out.close()
        path = file_system(self.spark, target)[1]
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(written, path):
            raise PublishedMeanwhileError(f"{target} exists")
