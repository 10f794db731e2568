"""Cluster forces into play styles by running k-means on their production mixes."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cogledger.learning.profiles import build_profiles
from cogledger.model import FORCE_KEY
from cogledger.operators.sizing import (
    SizedCheckpoint,
    lookup,
    checkpoint_with_size,
    add_row_numbers,
    checkpoint_rows,
)
from cogledger.session import run_concurrently

# Each item gets its own dimension, up to this limit. Centroids are dense and must fit in a
# broadcast, so lower-weight items beyond the limit share dimensions with others. None is dropped.
_MAX_DIMENSIONS = 2**20


def cluster_playstyles(
    latest: DataFrame, num_clusters: int = 8, restarts: int = 3
) -> DataFrame:
    """Assign each force a ``style`` cluster and its exact ``distance`` from the cluster's centroid.

    Fits ``restarts`` models concurrently and keeps the one with the lowest training cost.
    """
    profiles = checkpoint_rows(build_profiles(latest))
    negated_weight = (-F.sum(F.col("share") ** 2)).alias("lightness")
    vocabulary = _explode_shares(profiles).groupBy("name").agg(negated_weight)
    vocabulary = checkpoint_with_size(
        add_row_numbers(vocabulary, [], ["lightness", "name"], "index")
    )
    if not vocabulary.count:
        return _add_centroid_distances(profiles.withColumn("style", F.lit(0)))
    vectors = checkpoint_rows(
        profiles.join(_build_sparse_vectors(profiles, vocabulary), list(FORCE_KEY))
    )

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=30, tol=1e-3, solver="row")
        return kmeans.setPredictionCol("style").fit(vectors)

    models = run_concurrently(latest.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _add_centroid_distances(best_model.transform(vectors))


def _explode_shares(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "*", F.inline(F.arrays_zip("names", "shares")).alias("name", "share")
    )


def _build_sparse_vectors(
    profiles: DataFrame, vocabulary: SizedCheckpoint
) -> DataFrame:
    """Encode shares as sparse ``features``, rounded to 12 decimals so equal profiles match exactly."""
    num_features = min(vocabulary.count, _MAX_DIMENSIONS)
    entries = (
        lookup(
            _explode_shares(profiles).select(*FORCE_KEY, "name", "share"),
            vocabulary,
            ["name"],
            spread_by=FORCE_KEY,
        )
        .repartition(*FORCE_KEY)
        .groupBy(*FORCE_KEY, (F.col("index") % num_features).alias("index"))
        .agg((F.rint(F.sum("share") * 1e12) / 1e12).alias("share"))
        .groupBy(*FORCE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("index", "share"))).alias("entries"))
    )
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    fields = f"0 AS type, {num_features} AS size, entries.index AS indices, entries.share AS values"
    vector_json = F.expr(f"to_json(struct(struct({fields}) AS features))")
    vector = F.from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return entries.select(*FORCE_KEY, vector.alias("features"))


def _add_centroid_distances(clustered: DataFrame) -> DataFrame:
    """Compute centroid distances over all items. Both broadcast tables have one row per cluster."""
    entries = _explode_shares(clustered).select(*FORCE_KEY, "style", "name", "share")
    cluster_sizes = F.broadcast(clustered.groupBy("style").count())
    totals = entries.groupBy("style", "name").agg(F.sum("share").alias("total"))
    mean = (F.col("total") / F.col("count")).alias("mean")
    centroids = checkpoint_with_size(
        totals.join(cluster_sizes, "style").select("style", "name", mean)
    )
    squared_norm = F.sum(F.col("mean") ** 2)
    centroid_norms = centroids.rows.groupBy("style").agg(
        squared_norm.alias("whole"), F.count("*").alias("all_names")
    )
    partial_distances = (
        lookup(entries, centroids, ["style", "name"], spread_by=FORCE_KEY)
        .groupBy(*FORCE_KEY, "style")
        .agg(
            F.count("*").alias("names"),
            F.sum((F.col("share") - F.col("mean")) ** 2).alias("apart"),
            squared_norm.alias("covered"),
        )
    )
    # Items missing from a profile have a share of zero, so each contributes its squared centroid value.
    missing_term = F.when(
        F.col("names") < F.col("all_names"), F.col("whole") - F.col("covered")
    )
    distance = F.sqrt(F.col("apart") + F.greatest(missing_term, F.lit(0.0))).alias(
        "distance"
    )
    return partial_distances.join(F.broadcast(centroid_norms), "style").select(
        *FORCE_KEY, "names", "style", distance
    )
