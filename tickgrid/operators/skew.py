"""Skew-resistant joins for data in which one station accounts for a large fraction of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

BROADCAST_THRESHOLD_BYTES = 64 << 20
ROWS_PER_TASK = 200_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
STREAM_SALTS = 32
USUAL_SHARE = 500_000
MAX_ROWS_PER_TASK = 8_000_000
# Above this partition count, Spark sorts shuffle rows on the map side, where they can spill.
BYPASS_MERGE_THRESHOLD = 200
_BYTES_PER_FIELD = 16


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for sorting or grouping ``n_rows``, averaging at most ``MAX_ROWS_PER_TASK`` rows each."""
    preferred_tasks = min(math.ceil(n_rows / USUAL_SHARE), BYPASS_MERGE_THRESHOLD)
    return max(
        preferred_tasks,
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is at most ``max_bytes``. Runs one aggregation."""
    field_sizes = [
        coalesce(octet_length(col(name).cast("string")), lit(0)) for name in df.columns
    ]
    total_bytes = df.agg(
        F.sum(sum(field_sizes, lit(_BYTES_PER_FIELD * len(field_sizes))))
    ).first()[0]
    return (total_bytes or 0) <= max_bytes


def find_hot_keys(
    df: DataFrame, key: Column, rows_per_task: int = ROWS_PER_TASK
) -> dict:
    """Return the row count of each key that has more than ``rows_per_task`` rows.

    Only the 1,000 most frequent keys are returned; any other key holds under 0.1% of the rows.
    """
    counts = df.groupBy(key.alias("key")).count().filter(col("count") > rows_per_task)
    return dict(counts.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS).collect())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_id: str = "tick_id",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner or left join skewed ``facts`` to a ``lookup`` that has one row per join key.

    Broadcasts the lookup if it is small enough. Otherwise falls back to :func:`salted_join`,
    with the task count estimated from the number of fact rows.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return facts.join(broadcast(lookup), list(on), how)
    tasks = (
        None
        if facts.isStreaming
        else estimate_task_count(facts.sparkSession, facts.count())
    )
    return salted_join(
        facts, lookup, on, how, row_id=row_id, rows_per_task=rows_per_task, tasks=tasks
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    rows_per_task: int = ROWS_PER_TASK,
    tasks: int | None = None,
) -> DataFrame:
    """Inner or left join skewed ``facts`` to a ``lookup`` of any size that has one row per join key.

    Fact rows with hot keys are salted by ``row_id``, and only the lookup rows for those keys are
    replicated. A stream cannot be counted in advance, so all of its keys are salted. Without ``tasks``,
    Spark chooses the partition count from the compressed size of the rows.
    """

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if tasks is None:
            return left.join(right, keys, how)
        return left.repartition(tasks, *keys).join(
            right.repartition(tasks, *keys).hint("merge"), keys, how
        )

    if facts.isStreaming:
        num_salts = lit(STREAM_SALTS)
    else:
        key_hash = xxhash64(*on)
        hot_keys = find_hot_keys(facts, key_hash, rows_per_task)
        if not hot_keys:
            return join(facts, lookup, list(on))
        num_salts = when(
            key_hash.isin(*hot_keys),
            min(max(hot_keys.values()) // rows_per_task + 1, MAX_SALTS),
        ).otherwise(1)

    salted_facts = facts.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join(salted_facts, replicated_lookup, [*on, "_salt"]).drop("_salt")
