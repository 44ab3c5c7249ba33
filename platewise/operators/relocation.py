"""Place inspections that were filed without a usable point.

A geocoder that doesn't find an address falls back to a catch-all point, such as the town centre, which
then collects many addresses. Where the same address is filed with a point of its own elsewhere, the
inspection can be moved there and linked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_m, rounded_latitude, rounded_longitude
from ..functions.text import fold_to_alnum
from ..session import run_folder

#: A point with so many different addresses belongs to none of them.
CATCH_ALL_ADDRESSES = 3


def relocate(inspections: DataFrame) -> DataFrame:
    """Prepared inspections with ``new_point`` and ``new_geores`` where one is found, and ``misplaced``:
    whether a row has no point or a catch-all one. Nothing else is changed, and repeated rows stay.

    An address goes to the point it is filed with most often, of equally frequent ones the smallest by
    its bytes. Case, accents and punctuation of addresses don't matter."""
    # Written once: the filters below would otherwise encode points and fold addresses again.
    path = f"{run_folder(inspections.sparkSession, 'relocate')}/inspections"
    inspections.withColumn("_address", F.nullif(fold_to_alnum("full_address"), F.lit(""))).write.parquet(path)
    rows = inspections.sparkSession.read.parquet(path)
    filed = rows.where("geores_binary IS NOT NULL").groupBy("geores_binary", "_address").agg(F.count("*").alias("_n"), F.first("geores").alias("_geores"))
    catch_all = filed.where("_address IS NOT NULL").groupBy("geores_binary").agg(F.count("*").alias("_addresses")).where(F.col("_addresses") >= CATCH_ALL_ADDRESSES)
    own = filed.where("_address IS NOT NULL").join(catch_all, "geores_binary", "left_anti")
    best = own.groupBy("_address").agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("geores_binary").alias("point"), F.col("_geores").alias("geores"))).alias("_best"))
    flagged = rows.join(catch_all, "geores_binary", "left").withColumn("misplaced", F.col("geores_binary").isNull() | F.col("_addresses").isNotNull())
    found = lambda field: F.when(F.col("misplaced"), F.col("_best")[field])
    return flagged.join(best, "_address", "left").select(*inspections.columns, "misplaced", found("point").alias("new_point"), found("geores").alias("new_geores"))


def at_new_points(relocated: DataFrame) -> DataFrame:
    """The prepared inspections, ready for linking, at their new points where there is one."""
    point = F.coalesce("new_geores", "geores")
    return relocated.withColumns({"geores_binary": F.coalesce("new_point", "geores_binary"), "geores_latitude": rounded_latitude(point), "geores_longitude": rounded_longitude(point),
                                  "geores": point}).drop("misplaced", "new_point", "new_geores")


def moves(relocated: DataFrame) -> DataFrame:
    """The misplaced inspections with their old and new point and the metres between."""
    both = F.col("geores").isNotNull() & F.col("new_geores").isNotNull()
    return relocated.where("misplaced").select(
        "app_libelle_etablissement", "siret", "full_address", "date_inspection", F.col("geores_binary").alias("old_point"), "new_point",
        F.when(both, haversine_m("geores", "new_geores")).alias("moved_m"))
