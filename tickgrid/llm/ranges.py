"""Range partitioning with explicit bounds, so that a window over a global sort order can run in parallel.

``repartitionByRange`` does not expose its bounds. Knowing them lets a row be replicated to every range that needs it.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    explode,
    floor,
    from_json,
    get,
    lag,
    lit,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class KeyRanges:
    """Key ranges numbered from 0. ``bounds`` holds the ascending, inclusive upper bounds of all but the last range."""

    bounds: Column
    count: int

    @classmethod
    def balanced(cls, df: DataFrame, key: Column) -> Self:
        """Build one range per shuffle partition, with roughly equal key counts. Sampling affects speed, never results."""
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys = df.select(key.alias("key"))
        stride = max(1, df.count() // min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES))
        sampled_keys = keys.filter(xxhash64("key") % stride == 0).agg(
            sort_array(collect_set("key")).alias("sample")
        )
        step = floor(size("sample") / n_ranges) + 1
        bounds_json = sampled_keys.select(
            to_json(F.filter("sample", lambda _, index: (index + 1) % step == 0))
        ).first()[0]
        return cls(
            from_json(lit(bounds_json), ArrayType(keys.schema["key"].dataType)),
            n_ranges,
        )

    def of(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""

        def advance(low: Column, step: Column) -> Column:
            return when(get(self.bounds, low + step - 1) < key, low + step).otherwise(
                low
            )

        steps = [1 << power for power in reversed(range(self.count.bit_length()))]
        return aggregate(lit(steps), lit(0), advance)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition so that each ``_range`` value gets its own partition."""
        return df.repartitionById(self.count, "_range")


def with_previous_value(df: DataFrame, sort_key: Column, value: Column) -> DataFrame:
    """Add ``value`` as ``own`` and its lag in ``sort_key`` order as ``previous`` (null for the first row).

    The last row of each range is replicated to the next range, so each task only needs its own partition.
    ``value`` is computed once per row, after the shuffle.
    """
    ranges = KeyRanges.balanced(df, sort_key)
    key = col("_key")
    primary_range = col("_home")
    keyed = df.withColumn("_key", sort_key).withColumn("_home", ranges.of(key))
    target_ranges = when(
        get(ranges.bounds, primary_range) == key,
        array(primary_range, primary_range + 1),
    ).otherwise(array(primary_range))
    partitioned = ranges.deal(
        keyed.withColumn("_range", explode(target_ranges))
    ).sortWithinPartitions("_range", "_key")
    previous_value = lag("own").over(Window.partitionBy("_range").orderBy("_key"))
    lagged = partitioned.withColumn("own", value).withColumn("previous", previous_value)
    return lagged.filter(col("_range") == primary_range).drop("_key", "_home", "_range")
