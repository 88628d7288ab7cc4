"""Cluster stations by the shape of their daily price curve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    forall,
    lit,
    median,
    sqrt,
    when,
)

from tickgrid.functions.clock import day_of
from tickgrid.operators.fuels import min_price_per_slot
from tickgrid.runtime import materialize

BLOCK_HOURS = 2
BLOCK_STARTS = tuple(range(6, 22, BLOCK_HOURS))
N_CLUSTERS = 4
SEED = 7


def build_daily_profiles(prices: DataFrame, fuel: str = "e10") -> DataFrame:
    """Build each station's ``profile``: the median ratio of price to daily median for each two-hour block.

    Stations missing a block are dropped. Slots are deduplicated first, so the date range bounds both medians' input.
    """
    hour = F.hour("day_hours")
    ratios = (
        min_price_per_slot(prices, [fuel])
        .withColumns({"day": day_of(), "block": hour - hour % BLOCK_HOURS})
        .repartition("short_id")
        .withColumn(
            "ratio",
            col(fuel) / median(fuel).over(Window.partitionBy("short_id", "day")),
        )
        .filter(col("block").isin(*BLOCK_STARTS))
    )
    medians = (
        median(when(col("block") == start, col("ratio"))) for start in BLOCK_STARTS
    )
    profiles = ratios.groupBy("short_id").agg(array(*medians).alias("profile"))
    return profiles.filter(forall("profile", lambda ratio: ratio.isNotNull()))


def cluster_station_profiles(
    profiles: DataFrame, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster profiles with k-means and return each one's ``swing`` (max/min) and ``distance`` to its centroid."""
    profiles = materialize(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if len(profiles.select("profile").distinct().take(2)) < 2:
        # MLlib needs at least two distinct points to fit a model.
        assigned = profiles.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=n_clusters, seed=SEED, predictionCol="cluster_id", initSteps=5
        )
        assigned = kmeans.fit(profiles).transform(profiles)

    profile = col("profile")
    blocks = range(len(BLOCK_STARTS))
    centroids = assigned.groupBy("cluster_id").agg(
        array(*(avg(profile[block]) for block in blocks)).alias("centre")
    )
    return assigned.join(broadcast(centroids), "cluster_id").select(
        "short_id",
        (array_max(profile) / array_min(profile)).alias("swing"),
        "cluster_id",
        sqrt(
            sum(F.pow(profile[block] - col("centre")[block], 2) for block in blocks)
        ).alias("distance"),
    )
