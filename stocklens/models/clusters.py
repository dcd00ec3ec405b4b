"""Products clustered by the seasonal shape of their demand."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import evaluate_once
from stocklens.functions.numbers import at_least_zero
from stocklens.operators.sales import demand_series, filter_period
from stocklens.scratch import checkpoint
from stocklens.settings import Period

SEED = 12
MIN_PARTITIONS = 8
PROFILES_PER_PARTITION = 500_000


class Clustering(NamedTuple):
    """``members`` has one row per product, ``profiles`` one per cluster."""

    members: DataFrame
    profiles: DataFrame


def build_seasonal_profiles(sales: DataFrame, history: Period) -> DataFrame:
    """Shares of demand from January to December, for products that sold in half of the months."""
    units = F.col("units")
    by_calendar_month = [
        sum(
            (units[i] for i, m in enumerate(history.months) if m.month == month),
            F.lit(0),
        )
        for month in range(1, 13)
    ]
    total = sum(F.col("totals")[month] for month in range(12))
    return (
        demand_series(filter_period(sales, history), history)
        .withColumn("units", evaluate_once(F.transform(units, at_least_zero)))
        .filter(F.size(F.array_remove(units, 0)) * 2 >= history.length)
        .withColumn("totals", evaluate_once(F.array(*by_calendar_month)))
        .select(
            "product_code",
            F.array_position("totals", F.array_max("totals"))
            .cast("int")
            .alias("peak_month"),
            F.array(*(F.col("totals")[month] / total for month in range(12))).alias(
                "profile"
            ),
        )
    )


def demand_profile_clusters(
    sales: DataFrame, history: Period, n_clusters: int = 4
) -> Clustering:
    """K-means over the seasonal profiles, with each product's distance to its cluster's mean."""
    profiles = checkpoint(build_seasonal_profiles(sales, history))
    assigned = profiles.withColumn(
        "cluster", _nearest_centroid(_fit_centroids(profiles, n_clusters))
    )
    mean_profile = F.array(*(F.avg(F.col("profile")[month]) for month in range(12)))
    means = checkpoint(
        assigned.groupBy("cluster").agg(
            F.count("*").alias("n_products"), mean_profile.alias("mean_profile")
        )
    )
    # One row for each cluster.
    distances = [
        F.when(F.col("cluster") == row.cluster, _euclidean_distance(row.mean_profile))
        for row in means.collect()
    ]
    members = assigned.withColumn("distance", F.coalesce(*distances, F.lit(0.0)))
    return Clustering(members.drop("profile"), means)


def _fit_centroids(profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fitted centres in the order of their peak months."""
    n_profiles = profiles.count()
    if n_profiles == 0:
        return []
    # Seeding samples partition by partition. A layout that depends on the data alone makes
    # every rerun, on any cluster, start from the same centres.
    n_partitions = max(MIN_PARTITIONS, n_profiles // PROFILES_PER_PARTITION)
    points = (
        profiles.repartition(n_partitions, "product_code")
        .sortWithinPartitions("product_code")
        .select(array_to_vector("profile").alias("features"))
    )
    # Unlike the default solver, this one copes with fewer distinct profiles than clusters.
    model = KMeans(k=n_clusters, seed=SEED, maxIter=100, solver="row").fit(points)
    centres = [centre.round(12).tolist() for centre in model.clusterCenters()]
    return sorted(centres, key=lambda centre: (centre.index(max(centre)), centre))


def _nearest_centroid(centres: list[list[float]]) -> Column:
    if not centres:
        return F.lit(0)
    distances = F.array(*(_euclidean_distance(centre) for centre in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _euclidean_distance(centre: list[float]) -> Column:
    squares = F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b))
    return F.sqrt(
        F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    )
