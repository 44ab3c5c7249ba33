"""Named tables and views in the session catalog, by layer (staging, intermediate, mart)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .releases import published


def materialize_table(df: DataFrame, layer: str, name: str, location: str) -> DataFrame:
    """Rebuild ``layer.name`` as a Parquet table stored at ``location`` (replacing its rows)
    and return it as read by name, so later jobs can scan it with ``spark.table``."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(f"`{layer}`.`{name}`")
    return spark.table(f"`{layer}`.`{name}`")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for the session; the view is recomputed on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def define_relations(spark: SparkSession, home: str) -> None:
    """Make every relation published in ``home`` readable as ``layer.name`` in SQL. Each view is
    replaced in one step and holds the release it was defined for."""
    for name, path in published(spark, home).items():
        layer, relation = name.split(".")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{relation}` AS SELECT * FROM parquet.`{path}`")
