"""Group embedding vectors around centroids, exactly and alike in every run.

Components are whole numbers after scaling, so distances and means carry no rounding that depends on
the order of rows. Every round compares each vector with the centroids, written into the query as
literals: ``zip_with`` and ``aggregate`` give the squared distance, and the least (distance, number)
pair names the cluster. The next centroids follow from one sum per component and cluster, which is all
that reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .stored import stored

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
#: A component x becomes the whole number floor(SCALE * x).
SCALE = 256
#: Another seed starts from other vectors.
SEED = 2


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``vector`` (whole numbers) of the embeddings with exactly ``components``
    components, all of them finite."""
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return embeddings.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose seeded ids have the smallest hashes: as good as random, and the same in every
    run. Vectors without an id come last; equal ids are ordered by their vectors."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.vector for r in vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()]


def nearest(vector: str, centroids: list[list[int]]) -> tuple[Column, Column]:
    """The nearest centroid as ``less_own`` and ``cluster`` (the smaller number wins a tie), and the
    vector's own square.

    The squared distance |x - c|^2 is |x|^2 + |c|^2 - 2xc. The first part is the same for all centroids,
    so it is left out of the comparison: the distance is ``less_own`` plus the vector's own square."""
    places = F.expr(f"array({', '.join('array(' + ', '.join(f'{x}L' for x in c) + ')' for c in centroids)})")
    known = F.expr(f"array({', '.join(f'struct({sum(x * x for x in c)}L AS square, {i} AS cluster)' for i, c in enumerate(centroids))})")

    def product(one: Column | str, other: Column | str) -> Column:
        return F.aggregate(F.zip_with(one, other, lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)

    own = product(vector, vector)
    return F.array_min(F.zip_with(F.transform(places, lambda c: product(vector, c)), known, lambda p, c: F.struct((c["square"] - 2 * p).alias("less_own"), c["cluster"].alias("cluster")))), own


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's vectors averaged by component, rounded down; one without vectors stays."""
    sums = (F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(len(centroids[0])))
    found = vectors.select("vector", nearest("vector", centroids)[0]["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect()
    means = {r.cluster: [total // r.n for total in r[2:]] for r in found}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` (squared, in scaled units) of every usable vector, and
    the final centroids.

    Vectors that are null, of another length, or with a null or non-finite component are left out.
    Repeated rows are vectors of their own. With fewer vectors than ``clusters`` each starts a cluster;
    without any, both results are empty. Squared distances must fit 64 bits, which holds for components
    up to a million; beyond that the job fails rather than overflow. Other columns are not read."""
    vectors = stored(whole_vectors(embeddings, components), "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    best, own = nearest("vector", centroids)
    found = vectors.select("vec_id", best.alias("best"), own.alias("own"))
    return stored(found.select("vec_id", "best.cluster", (F.col("best.less_own") + F.col("own")).alias("distance")), "clusters"), centroids


def run_cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the embeddings of ``root``; every vector is shown with its cluster's inertia (summed
    distances), that of all clusters, and a hash of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(table_path(root, "embeddings")))
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids] or [""]
    of_cluster = lambda values, kind: F.get(F.array(*(F.lit(v).cast(kind) for v in values)), F.col("cluster"))
    return found.select(
        "vec_id", "cluster", "distance", of_cluster([inertia.get(i, 0) for i in range(len(hashes))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(hashes, "string").alias("centroid_sha256"))
