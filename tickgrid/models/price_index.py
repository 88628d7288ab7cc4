"""A weekly price index adjusted for changes in the set of reporting stations.

The two-way fixed effects model, price = week effect + station effect, is fitted by least squares.
A station's effect is its mean residual, so it can be eliminated, leaving one equation per week.
Each task sums the coefficients of those equations over its stations. The size of the system
depends only on the number of weeks, so it is solved directly, with one pass over the data and no
iterative solver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count

from tickgrid.functions.clock import week_total
from tickgrid.operators.fuels import unpivot_positive_prices
from tickgrid.runtime import run_concurrently
from tickgrid.schemas import DOUBLE, FUELS, INT, LONG, STRING, build_schema

INDEX_SCHEMA = build_schema(
    fuel=STRING,
    iso_year=INT,
    iso_week=INT,
    n_stations=LONG,
    raw_mean=DOUBLE,
    index_price=DOUBLE,
)


def compute_weekly_index(weekly: DataFrame) -> DataFrame:
    """Return the raw mean and week effect per fuel and week, with the effects of connected stations summing to 0."""
    prices = unpivot_positive_prices(
        weekly.repartition("short_id"), "short_id", week_total().alias("week")
    )
    spark = weekly.sparkSession
    week_stats, overlaps = run_concurrently(
        spark,
        lambda: _aggregate_by_week(prices).toArrow(),
        lambda: _compute_week_overlaps(prices).toArrow(),
    )
    week_stats = week_stats.to_pandas().assign(index_price=np.nan)
    overlaps = overlaps.to_pandas()

    for fuel, fuel_stats in week_stats.groupby("fuel"):
        matrix = overlaps[overlaps.fuel == fuel].pivot(
            index="week", columns="other_week", values="weight"
        )
        matrix = (
            matrix.reindex(index=fuel_stats.week, columns=fuel_stats.week)
            .fillna(0.0)
            .to_numpy()
        )
        week_stats.loc[fuel_stats.index, "index_price"] = _solve_week_effects(
            fuel_stats, matrix
        )

    week_stats["iso_year"], week_stats["iso_week"] = divmod(week_stats.week, 100)
    return spark.createDataFrame(
        pa.Table.from_pandas(week_stats[INDEX_SCHEMA.names], preserve_index=False),
        INDEX_SCHEMA,
    )


def _aggregate_by_week(prices: DataFrame) -> DataFrame:
    series_window = Window.partitionBy("short_id", "fuel")
    with_series_stats = prices.withColumns(
        {
            "own_mean": avg("price").over(series_window),
            "share": 1 / count("*").over(series_window),
        }
    )
    return with_series_stats.groupBy("fuel", "week").agg(
        count("*").alias("n_stations"),
        avg("price").alias("raw_mean"),
        F.sum(col("price") - col("own_mean")).alias("excess"),
        F.sum("share").alias("share"),
        F.sum(col("share") * col("own_mean")).alias("shared_means"),
    )


def _compute_week_overlaps(prices: DataFrame) -> DataFrame:
    """For each pair of weeks, count the stations priced in both, weighting each by the inverse of its week count."""

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fuel in FUELS:
                week_lists = batch["weeks"].filter(pc.equal(batch["fuel"], fuel))
                weeks, week_indices = np.unique(
                    week_lists.flatten().to_numpy(), return_inverse=True
                )
                incidence = np.zeros((len(week_lists), len(weeks)))
                incidence[
                    week_lists.value_parent_indices().to_numpy(), week_indices
                ] = 1.0
                gram = incidence.T @ (incidence / incidence.sum(axis=1, keepdims=True))
                i, j = np.nonzero(gram)
                yield pa.record_batch(
                    {
                        "fuel": pa.repeat(fuel, len(i)),
                        "week": weeks[i],
                        "other_week": weeks[j],
                        "weight": gram[i, j],
                    }
                )

    weeks_by_series = prices.groupBy("short_id", "fuel").agg(
        collect_list("week").alias("weeks")
    )
    partial_sums = weeks_by_series.mapInArrow(
        compute_gram_matrices, "fuel string, week int, other_week int, weight double"
    )
    return partial_sums.groupBy("fuel", "week", "other_week").agg(
        F.sum("weight").alias("weight")
    )


def _solve_week_effects(week_stats: pd.DataFrame, overlaps: np.ndarray) -> np.ndarray:
    """Solve the normal equations, which have one free constant per connected component of weeks."""
    connected = np.sign(overlaps)
    for _ in range(len(week_stats).bit_length()):
        connected = np.sign(connected @ connected)

    # Adding each component's sum-to-zero constraint to all of its equations makes the solution unique.
    coefficients = (
        np.diag(week_stats.n_stations.to_numpy())
        - overlaps
        + connected * week_stats.share.to_numpy()
    )
    return np.linalg.solve(
        coefficients,
        week_stats.excess.to_numpy() + connected @ week_stats.shared_means.to_numpy(),
    )
