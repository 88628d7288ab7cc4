"""Ranking, row numbering and exact percentiles for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tickgrid.operators.skew import fits_broadcast
from tickgrid.runtime import materialize

PRICE_BUCKET_WIDTH = 0.002


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], n: int
) -> DataFrame:
    """Return the rows in each group with a dense rank of at most ``n``. Spark applies the limit before the shuffle."""
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("_place", rank).filter(col("_place") <= n).drop("_place")


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, following the total order defined by ``order_cols``.

    Rows are range-partitioned and numbered within each partition; only one count per
    partition is collected. Range bounds are sampled, so the numbered rows are materialized:
    otherwise a recomputed partition could contain different rows from those that were counted.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.withColumn(output_col, col(output_col) + offset).drop("_range")


def summarize_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    count_conditions: Mapping[str, Column] | None = None,
    band: float = PRICE_BUCKET_WIDTH,
) -> DataFrame:
    """Compute the count ``n``, the ``mean`` and exact, linearly interpolated percentiles per group.

    ``percentiles`` maps output columns to fractions, and ``count_conditions`` maps additional output columns to
    predicates on ``value_col`` whose matching rows are counted. Keys must not be null; null values are ignored.
    ``df`` is read twice, so computed floats, whose last digits can vary, must be materialized first.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. Instead, a histogram
    with buckets of width ``band`` locates each target rank, and only the distinct values in those
    few buckets are sorted. The bucket width affects performance, never the result.
    """
    count_conditions, value, bucket_keys = (
        count_conditions or {},
        col(value_col),
        [*keys, "_band"],
    )
    bucketed_df = df.dropna(subset=[*keys, value_col]).withColumn(
        "_band", floor(value / band)
    )

    aggs = {
        "n": count("*"),
        "_sum": F.sum(value),
        **{name: count_if(cond) for name, cond in count_conditions.items()},
    }
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggs.items()))
        .select(
            *bucket_keys,
            col("n").alias("_size"),
            (F.sum("n").over(cumulative_window) - col("n")).alias("_below"),
            *(F.sum(name).over(group_window).alias(name) for name in aggs),
        )
    )

    rank_offset = col("_below")
    freq = col("_copies")
    ranks = {name: fraction * (col("n") - 1) for name, fraction in percentiles.items()}
    contains_rank = [
        (ceil(rank) >= rank_offset) & (floor(rank) < rank_offset + col("_size"))
        for rank in ranks.values()
    ]
    target_buckets = materialize(histogram.filter(reduce(or_, contains_rank)))
    if fits_broadcast(target_buckets.select(*bucket_keys)):
        bucketed_df = bucketed_df.join(
            broadcast(target_buckets.select(*bucket_keys)), bucket_keys, "left_semi"
        )

    freq_df = (
        bucketed_df.groupBy(*bucket_keys, value_col)
        .agg(count("*").alias("_copies"))
        .join(target_buckets, bucket_keys)
    )
    freq_df = freq_df.withColumn(
        "_rank",
        rank_offset
        + F.sum(freq).over(Window.partitionBy(*bucket_keys).orderBy(value_col))
        - freq,
    )

    def interpolate(rank: Column) -> Column:
        lower = F.max(when(col("_rank") <= floor(rank), value))
        upper = F.max(when(col("_rank") <= ceil(rank), value))
        weight = F.max(rank - floor(rank))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return freq_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("n", *count_conditions)),
        (F.max("_sum") / F.max("n")).alias("mean"),
        *(interpolate(rank).alias(name) for name, rank in ranks.items()),
    )
