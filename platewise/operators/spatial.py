"""Distance join: every pair of rows whose points lie within a great-circle radius.

Spark plans a bare distance predicate as a nested-loop join. Instead, space is cut into
cubes in earth-centred 3-D coordinates. One side (``replicate``) is copied into every cube
its reach ball touches (at most 8, about 3.4 on average with the default cube side of
4 x radius); the other side stays in its home cube. An equi-join on the cube finds every
candidate exactly once, and the exact haversine test keeps the true pairs.

Skew: many rows of both sides geocoded to one spot meet in one cube, where the work is rows times rows,
however few bytes they take. Both sides are therefore written once with their cubes and counted. Where a
cube expects more than ``pairs_per_task`` pairs, its rows form a grid: each side is cut into parts, and
every part of one meets every part of the other in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, haversine_m, reach_cells_xyz, to_cartesian
from ..session import run_folder
from .prefilter import likely_in

# Extra reach so that rounding in the 3-D coordinates cannot hide a pair at the boundary.
BOUNDARY_SLACK_M = 0.001
#: Pairs of one cube that a task compares, at a few million a second.
PAIRS_PER_TASK = 20_000_000

_CELL = ("_cx", "_cy", "_cz")


def _with_xyz(df: DataFrame, point: str) -> DataFrame:
    # The 3-D coordinates become columns so that cell expressions reference plain columns.
    # No filter on the point is applied: it would be pushed below the projection that
    # decodes the point and repeat the decoding in its condition. Rows without a point get
    # an unmatched cell instead (see _NO_CELL).
    x, y, z = to_cartesian(point)
    return df.withColumns({"_x": x, "_y": y, "_z": z})


# A row without a point gets a cell far outside the grid, different on the two sides, so
# it never matches. Keeping the cell columns non-NULL stops Spark from inferring NOT NULL
# filters on them, which it would push below the projections and evaluate the point
# decoding a second time in the scan stage.
_NO_CELL = -(1 << 62)


def _no_cell(side_tag: int):
    return {"_cx": F.lit(_NO_CELL), "_cy": F.lit(0).cast("bigint"), "_cz": F.lit(side_tag).cast("bigint")}


def _with_home(df: DataFrame, point: str, side: float) -> DataFrame:
    xyz = _with_xyz(df, point)
    missing = _no_cell(2)
    cells = {n: F.coalesce(F.floor(F.col(a) / side), missing[n]) for n, a in zip(_CELL, ("_x", "_y", "_z"))}
    return xyz.withColumns(cells).drop("_x", "_y", "_z")


def _with_reach(df: DataFrame, point: str, side: float, reach: float) -> DataFrame:
    cells = reach_cells_xyz(F.col("_x"), F.col("_y"), F.col("_z"), side, reach)
    missing = F.array(F.struct(*[c.alias(n[1:]) for n, c in _no_cell(1).items()]))
    xyz = _with_xyz(df, point).withColumn("_cell", F.explode(F.coalesce(cells, missing)))
    exploded = xyz.drop("_x", "_y", "_z")
    return exploded.withColumns({n: F.col("_cell")[f] for n, f in zip(_CELL, ("cx", "cy", "cz"))}).drop("_cell")


def _written(df: DataFrame) -> DataFrame:
    """The rows with a number each, computed once. A task that runs again then deals them out alike."""
    path = f"{run_folder(df.sparkSession, 'distance_join')}/side"
    df.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _hot_cells(copied: DataFrame, home: DataFrame, pairs_per_task: int) -> DataFrame:
    """Cubes with too many pairs for a task, and into how many parts each side is cut: as unevenly as
    the sides are long, so that the fewest rows are copied."""
    counts = copied.groupBy(*_CELL).agg(F.count("*").cast("double").alias("_a")).join(home.groupBy(*_CELL).agg(F.count("*").cast("double").alias("_b")), list(_CELL))
    tasks = F.col("_a") * F.col("_b") / pairs_per_task
    parts = F.least(F.col("_a"), F.greatest(F.lit(1.0), F.ceil(F.sqrt(tasks * F.col("_a") / F.col("_b")))))
    return counts.where(tasks > 1).withColumn("_copied_parts", parts.cast("int")).select(
        *_CELL, "_copied_parts", F.ceil(tasks / F.col("_copied_parts")).cast("int").alias("_home_parts"))


def _dealt(side: DataFrame, hot: DataFrame, own: str, other: str) -> DataFrame:
    """Each row with its own part and a copy for every part of the other side."""
    joined = side.join(hot, list(_CELL), "left")
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(other), F.lit(1)).cast("long") - 1)
    return joined.withColumn(f"{own}_at", F.pmod("_row", F.coalesce(F.col(own), F.lit(1)))).withColumn(f"{other}_at", F.explode(copies)).drop(own, other)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    left_point: str,
    right_point: str,
    meters: float = 30.0,
    distance_col: str | None = "distance_m",
    replicate: str = "left",
    cell_factor: float = 4.0,
    pairs_per_task: int | None = PAIRS_PER_TASK,
    radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on great-circle distance <= ``meters``
    (inclusive). NULL points never match; repeated rows give repeated pairs. Column names
    of the two sides must not collide. ``distance_col`` (if given) holds the distance. Without
    ``pairs_per_task`` nothing is written, and one task compares all pairs of a cube."""
    if meters <= 0 or cell_factor < 2:
        raise ValueError("meters must be positive and cell_factor at least 2")
    side = meters * cell_factor
    reach = meters + BOUNDARY_SLACK_M
    if replicate == "left":
        copied, home, copied_pt, home_pt = left, right, left_point, right_point
    else:
        copied, home, copied_pt, home_pt = right, left, right_point, left_point
    copied = _with_reach(copied, copied_pt, side, reach)
    home = _with_home(home, home_pt, side)

    keys = list(_CELL)
    if pairs_per_task:
        copied, home = _written(copied), _written(home)
        hot = _hot_cells(copied, home, pairs_per_task)
        # Most cubes hold rows of one side only; those rows stay where they are.
        copied, home = likely_in(copied, home, _CELL), likely_in(home, copied, _CELL)
        if not hot.isEmpty():
            copied, home = _dealt(copied, hot, "_copied_parts", "_home_parts"), _dealt(home, hot, "_home_parts", "_copied_parts")
            keys += ["_copied_parts_at", "_home_parts_at"]
        copied, home = copied.drop("_row"), home.drop("_row")

    pairs = copied.join(home, keys, "inner").drop(*keys)
    dist_name = distance_col or "_distance_m"
    pairs = pairs.withColumn(dist_name, haversine_m(left_point, right_point, radius))
    pairs = pairs.where(F.col(dist_name) <= F.lit(meters))
    return pairs if distance_col else pairs.drop(dist_name)
