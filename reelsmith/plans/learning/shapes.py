"""K-means clustering of films by rating distribution, such as mostly high, mostly low or polarised."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.expressions import literal_array
from reelsmith.plans.ratings.counts import COUNT_COLUMNS
from reelsmith.workspace import materialize


def cluster_rating_distributions(
    counts: DataFrame, n_clusters: int = 8, min_ratings: int = 20
) -> DataFrame:
    """Return the half-star rating ``shares`` and nearest k-means centroid of films with at least ``min_ratings``."""
    eligible_films = counts.withColumn(
        "n_ratings", sum(map(F.col, COUNT_COLUMNS))
    ).filter(F.col("n_ratings") >= min_ratings)
    shares = F.transform(F.array(*COUNT_COLUMNS), lambda n: n / F.col("n_ratings"))
    films = materialize(
        eligible_films.select("movie_id", "n_ratings", shares.alias("shares"))
    )
    centroids = []
    if not films.isEmpty():
        features_df = films.select(array_to_vector("shares").alias("features"))
        centroids = (
            KMeans(k=n_clusters, maxIter=20, tol=1e-3, seed=0)
            .fit(features_df)
            .clusterCenters()
        )

    def build_distance_struct(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(
            "shares",
            centroid,
            lambda share, centroid_share: (share - centroid_share) ** 2,
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("squared_distance"),
            index.alias("cluster_no"),
            centroid.alias("centre"),
        )

    centroid_array = F.array(
        *[literal_array(centroid.tolist()) for centroid in centroids]
    ).cast("array<array<double>>")
    assignments = films.withColumn(
        "nearest", F.array_min(F.transform(centroid_array, build_distance_struct))
    )
    return assignments.select(
        *films.columns,
        "nearest.cluster_no",
        "nearest.centre",
        "nearest.squared_distance",
    )
