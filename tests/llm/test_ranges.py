from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.llm.samples import table, sort_rows
from tickgrid.llm.ranges import KeyRanges, with_previous_value


def test_ranges_are_ordered_and_balanced_for_skewed_keys(spark):
    df = spark.range(20_000).select((col("id") ** 4).alias("key"))
    ranges = KeyRanges.balanced(df, col("key"))
    range_stats = sorted(
        df.groupBy(ranges.of(col("key")))
        .agg(F.min("key"), F.max("key"), count("*"))
        .collect()
    )
    assert [stats[0] for stats in range_stats] == list(range(ranges.count))
    assert all(lower[2] < upper[1] for lower, upper in pairwise(range_stats))
    assert max(stats[3] for stats in range_stats) < 2 * 20_000 / ranges.count


def test_previous_value_crosses_range_boundaries(spark):
    for keys in ([n**3 for n in range(-300, 300)], [5, 9], [5], []):
        lagged_df = with_previous_value(
            table(spark, zip(keys), "key bigint"), col("key"), col("key")
        )
        assert sort_rows(lagged_df.collect()) == sort_rows(
            zip(keys, keys, [None, *keys])
        )
