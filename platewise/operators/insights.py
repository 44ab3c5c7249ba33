"""What the linked inspections and ratings say: grade trends, rating periods and a town guide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .linkage import DATE, GRADE, OSM, VENUE_ID
from .mart import PLACES_PREFIX

_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_WHOLE = r"^-?(0|[1-9][0-9]*)$"


def as_number(text: str, kind: str = "double") -> Column:
    """Text written like a JSON number as ``kind``; anything else is null."""
    return F.when(F.col(text).rlike(_WHOLE if kind == "bigint" else _NUMBER), F.col(text).try_cast(kind))


def grade_trend(inspected: DataFrame) -> DataFrame:
    """Per department and quarter, how many venues with a grade improved or worsened.

    ``inspected`` has a row per venue and linked inspection. A grade changes only when a venue is
    inspected, so each venue needs one row per quarter with an inspection, held against its last
    one; venues inspected earlier are counted by a running sum over the quarters."""
    venue = ["department", "venue"]
    graded = inspected.select(
        F.col(OSM + "meta_name_dep").alias("department"), F.col(VENUE_ID).alias("venue"), F.col(DATE).cast("date").alias("day"), F.col(GRADE).alias("grade"),
    ).where(F.col("venue").isNotNull() & F.col("day").isNotNull() & F.col("grade").between(1, 5))
    last = graded.groupBy(*venue, F.trunc("day", "quarter").alias("quarter_start")).agg(F.max(F.struct("day", (-F.col("grade")).alias("grade"))).alias("last"))
    last = last.select(*venue, "quarter_start", (-F.col("last.grade")).alias("grade"))
    before = F.lag("grade").over(Window.partitionBy(*venue).orderBy("quarter_start"))
    per_quarter = last.withColumn("before", before).groupBy("department", "quarter_start").agg(
        F.count_if(F.col("before").isNull()).alias("first_graded"), F.count_if(F.col("grade") < F.col("before")).alias("improved"),
        F.count_if(F.col("grade") > F.col("before")).alias("worsened"))
    so_far = F.sum("first_graded").over(Window.partitionBy("department").orderBy("quarter_start"))
    return per_quarter.select("department", "quarter_start", so_far.alias("venues"), "improved", "worsened").withColumns(
        {"improved_share": F.col("improved") / F.col("venues"), "worsened_share": F.col("worsened") / F.col("venues")})


def rating_periods(log: DataFrame, stage) -> DataFrame:
    """Successive responses of a venue with equal ratings as one period.

    ``stage`` extracts the ``rating`` from log rows. Of responses logged at the same time, the one
    with the greatest text counts."""
    once = log.groupBy("meta_osm_id", "created_at").agg(F.max("response").alias("response"))
    by_time = Window.partitionBy("meta_osm_id").orderBy("created_at")
    rated = stage(once).select("meta_osm_id", "created_at", as_number("rating").alias("rating"))
    begins = ~F.col("rating").eqNullSafe(F.lag("rating").over(by_time)) | F.lag("created_at").over(by_time).isNull()
    periods = rated.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(by_time)).groupBy("meta_osm_id", "period").agg(
        F.min("created_at").alias("valid_from"), F.first("rating").alias("rating"), F.count("*").alias("responses"))
    order = Window.partitionBy("meta_osm_id").orderBy("period")
    return periods.select("meta_osm_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "rating", "responses",
                          (F.col("rating") - F.lag("rating").over(order)).alias("change"))


def town_guide(mart: DataFrame, places: int = 10) -> DataFrame:
    """The best-rated venues of each town among those whose latest inspection got grade 1.

    ``mart`` has each link once, with its venue's latest rating. Equal venues share a rank."""
    venue = {"department": OSM + "meta_name_dep", "town": OSM + "meta_name_com", "meta_osm_id": VENUE_ID, "name": OSM + "name"}
    rows = mart.where(F.col(VENUE_ID).isNotNull()).select(
        *(F.col(c).alias(n) for n, c in venue.items()), F.struct(F.col(DATE).cast("date").alias("day"), (-F.col(GRADE)).alias("grade")).alias("inspected"),
        as_number(PLACES_PREFIX + "rating").alias("rating"), as_number(PLACES_PREFIX + "userRatingCount", "bigint").alias("rating_count"))
    venues = rows.groupBy(*venue).agg(F.max("inspected").alias("last"), F.max("rating").alias("rating"), F.max("rating_count").alias("rating_count"))
    best = venues.where("last.grade = -1 AND last.day IS NOT NULL AND rating IS NOT NULL")
    ranking = F.rank().over(Window.partitionBy("department", "town").orderBy(F.desc("rating"), F.desc_nulls_last("rating_count")))
    return best.withColumn("ranking", ranking).where(F.col("ranking") <= places).select(
        "department", "town", "ranking", "meta_osm_id", "name", "rating", "rating_count", F.col("last.day").alias("last_inspection"))
