"""Skew-tolerant window scans (previous value, next value, running maximum) over each station's ticks.

A non-hot station is a single window partition. A hot station is split into blocks along the sort
order. Each block is aggregated to one row, the same scan runs over those rows, and the result is joined
back to give each block the aggregate of all preceding blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tickgrid.functions.clock import MICROS_PER_HOUR
from tickgrid.operators.skew import ROWS_PER_TASK, find_hot_keys
from tickgrid.runtime import materialize

STATION_KEY = "station_uuid"

MIN_IDS_PER_BLOCK = 32_768


class _ScanAggregator(NamedTuple):
    """Defines how a scan aggregates the preceding rows in its sort direction."""

    direction: Callable[[str], Column]
    running: Callable[[str], Column]
    """Window function that takes a column name."""
    total: Callable[[str, Column], Column]
    """Equivalent aggregate over a whole block, which also takes each row's sort key."""
    combine: Callable[[Column, Column], Column]
    """Merges the result within a block with that of the preceding blocks."""


_PREVIOUS = _ScanAggregator(asc, partial(last, ignorenulls=True), max_by, coalesce)
_FOLLOWING = _ScanAggregator(desc, partial(last, ignorenulls=True), min_by, coalesce)
_GREATEST = _ScanAggregator(asc, F.max, lambda name, _sort_key: F.max(name), greatest)


@dataclass(frozen=True)
class TickSequences:
    """A sort order for each station's ticks, plus the nested ``blocks`` (coarsest first) that split hot stations.

    Scans keep the block columns in their output, so subsequent scans need no additional shuffle.
    """

    order: Sequence[str]
    hot_stations: Sequence[str]
    blocks: Mapping[str, Column]

    @classmethod
    def by_time(
        cls, ticks: DataFrame, rows_per_task: int = ROWS_PER_TASK
    ) -> "TickSequences":
        """Order by time, then ID. Hot stations are split by hour, and oversized hours by timestamp and ID range."""
        hot_keys = list(find_hot_keys(ticks, col(STATION_KEY), rows_per_task))
        blocks = {}
        if hot_keys:
            is_hot = col(STATION_KEY).isin(hot_keys)
            micros = unix_micros("tick_time")
            blocks["_hour"] = when(is_hot, floor(micros / MICROS_PER_HOUR)).otherwise(0)
            station_hour = xxhash64(STATION_KEY, blocks["_hour"])
            if hot_hours := find_hot_keys(
                ticks.filter(is_hot), station_hour, rows_per_task
            ):
                blocks["_burst"] = _id_block(
                    is_hot & station_hour.isin(*hot_hours),
                    micros,
                    max(hot_hours.values()),
                )
        return cls(["tick_time", "tick_id"], hot_keys, blocks)

    @classmethod
    def by_arrival(
        cls, ticks: DataFrame, rows_per_task: int = ROWS_PER_TASK
    ) -> "TickSequences":
        """Order by file day, then ID, with nulls first."""
        hot_keys = find_hot_keys(ticks, col(STATION_KEY), rows_per_task)
        blocks = {}
        if hot_keys:
            blocks["_arrival"] = _id_block(
                col(STATION_KEY).isin(*hot_keys),
                col("file_day"),
                max(hot_keys.values()),
            )
        return cls(["file_day", "tick_id"], list(hot_keys), blocks)

    def apart(
        self,
        ticks: DataFrame,
        scan_fn: Callable[["TickSequences", DataFrame], DataFrame],
    ) -> DataFrame:
        """Run ``scan_fn`` on non-hot and hot stations separately, so only hot stations incur the block overhead.

        Each block-based scan reads its input twice, so the hot stations' ticks are materialized first.
        """
        if not self.hot_stations:
            return scan_fn(self, ticks)
        is_hot = col(STATION_KEY).isin(*self.hot_stations)
        non_hot_df = scan_fn(TickSequences(self.order, [], {}), ticks.filter(~is_hot))
        return non_hot_df.unionByName(
            scan_fn(self, materialize(ticks.filter(is_hot))).drop(*self.blocks)
        )

    def gather(self, ticks: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition ``ticks`` by station and block ahead of the scans, so columns added later are not shuffled."""
        return ticks.withColumns(dict(self.blocks)).repartition(
            num_partitions, STATION_KEY, *self.blocks
        )

    def ends_block(self) -> Column:
        """Return whether a scanned tick is the last in its block. A non-hot station has a single block."""
        return (
            lead(lit(True))
            .over(Window.partitionBy(STATION_KEY, *self.blocks).orderBy(*self.order))
            .isNull()
        )

    def previous(self, ticks: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add each column's previous non-null value within the station, excluding the current tick."""
        return self._scan(ticks, columns, _PREVIOUS)

    def following(self, ticks: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add each column's next non-null value within the station, excluding the current tick."""
        return self._scan(ticks, columns, _FOLLOWING)

    def greatest_so_far(
        self, ticks: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add each column's running maximum within the station, excluding the current tick."""
        return self._scan(ticks, columns, _GREATEST)

    def _scan(
        self,
        ticks: DataFrame,
        columns: Mapping[str, Column],
        aggregator: _ScanAggregator,
    ) -> DataFrame:
        def scan(
            df: DataFrame, block_keys: list[str], order_cols: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*block_keys).orderBy(
                *map(aggregator.direction, order_cols)
            )
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            running_cols = {
                name: aggregator.running(name).over(preceding_window)
                for name in columns
            }
            if block_keys == [STATION_KEY]:
                return df.withColumns(running_cols)

            sort_key = struct(*order_cols)
            block_aggs = (
                aggregator.total(name, when(col(name).isNotNull(), sort_key)).alias(
                    name
                )
                for name in columns
            )
            block_df = (
                df.filter(col(STATION_KEY).isin(*self.hot_stations))
                .groupBy(*block_keys)
                .agg(*block_aggs)
            )
            prefix_df = scan(block_df, block_keys[:-1], block_keys[-1:]).select(
                *block_keys, struct(*columns).alias("_carried")
            )
            merged_cols = {
                name: aggregator.combine(running_cols[name], col("_carried")[name])
                for name in columns
            }
            return (
                df.join(prefix_df.hint("shuffle_hash"), block_keys, "left")
                .withColumns(merged_cols)
                .drop("_carried")
            )

        missing_blocks = {
            name: block
            for name, block in self.blocks.items()
            if name not in ticks.columns
        }
        return scan(
            ticks.withColumns({**columns, **missing_blocks}),
            [STATION_KEY, *self.blocks],
            self.order,
        )


def _id_block(condition: Column, time_key: Column, n_ticks: int) -> Column:
    """Return a block key of ``time_key`` and ID range for ticks matching ``condition``, and a constant for the rest.

    IDs are unique, so the range width bounds the block size. A width near the square root of
    ``n_ticks`` keeps both the block size and the number of blocks small.
    """
    id_bucket = shiftright(
        "tick_id", max(math.isqrt(n_ticks), MIN_IDS_PER_BLOCK).bit_length() - 1
    )
    return struct(
        when(condition, time_key).alias("moment"),
        when(condition, id_bucket).alias("ids"),
    )
