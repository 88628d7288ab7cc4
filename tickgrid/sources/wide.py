"""The wide price table: one row per slot and one column per station and fuel.

Tens of thousands of columns are too many for a single Spark schema, so the table is stored as Feather
chunks of consecutive station ids. All chunks have the same rows, so they can be concatenated column-wise.
Spark shuffles and sorts the long-format rows as compressed blocks. Each task processes one chunk at a time,
accumulating its blocks into a matrix.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, pmod

from tickgrid.functions.prices import nan_to_null
from tickgrid.operators.skew import find_hot_keys, estimate_task_count
from tickgrid.schemas import FUELS, PRICES_SCHEMA
from tickgrid.sources.blocks import pack_blocks
from tickgrid.sources.feather import read_binary_files
from tickgrid.sources.published import PartitionPaths, PublishedTable
from tickgrid.sources.task_files import deserialize_feather, write_feather

IDS_PER_CHUNK = 64

# The order of each station's three columns.
COLUMN_FUELS = ("diesel", "e10", "e5")


class WideTable(PublishedTable):
    """Accepts and returns prices in long format but stores them in wide format. Duplicates of a cell are averaged."""

    def __init__(
        self, spark: SparkSession, root: str, ids_per_piece: int = IDS_PER_CHUNK
    ):
        super().__init__(spark, root, PRICES_SCHEMA)
        self.ids_per_piece = ids_per_piece

    def matrix(self, short_ids: Iterable[int]) -> DataFrame:
        """Return the given stations' columns for slots where any of them has a price, reading only their chunks."""
        ids = sorted(set(short_ids))
        prices_df = self.read(map(self._piece_of, ids)).filter(
            col("short_id").isin(ids)
        )
        pivoted_df = (
            prices_df.groupBy("day_hours")
            .pivot("short_id", ids)
            .agg(*(F.max(fuel).alias(fuel) for fuel in FUELS))
        )
        return pivoted_df.select(
            "day_hours",
            *(
                pivoted_df[f"{i}_{f}"].alias(f"{f}_{i}")
                for i in ids
                for f in COLUMN_FUELS
            ),
        )

    def cells(self) -> DataFrame:
        """Return one row per non-null cell, with its wide-format column name."""
        cells_df = self.read().unpivot(
            ["day_hours", "short_id"], list(FUELS), "fuel", "price"
        )
        return cells_df.filter(col("price").isNotNull()).withColumn(
            "column_name", concat_ws("_", "fuel", "short_id")
        )

    def _piece_of(self, short_id: int) -> str:
        return str(short_id - short_id % self.ids_per_piece)

    def _write(self, df: DataFrame, target: str) -> PartitionPaths:
        output_dir = self.folder.path(target)
        # Safe to collect: a year has at most 17,568 slots, regardless of the number of stations.
        slot_counts = df.groupBy("day_hours").count().toArrow()
        slots = np.sort(slot_counts["day_hours"].to_numpy())
        num_tasks = estimate_task_count(
            self.spark, sum(slot_counts["count"].to_pylist())
        )
        chunk_size = self.ids_per_piece

        def write_chunk(
            block_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shape = (chunk_size, len(COLUMN_FUELS), len(slots))
            sums, counts, ids = (
                np.zeros(shape),
                np.zeros(shape, np.int64),
                np.empty(0, np.int64),
            )
            for batch in deserialize_feather(
                block_batch.select(["block"]) for block_batch in block_batches
            ):
                short_ids = batch["short_id"].to_numpy()
                slot_idx = np.searchsorted(slots, batch["day_hours"].to_numpy())
                ids = np.union1d(ids, short_ids)
                for fuel_idx, fuel in enumerate(COLUMN_FUELS):
                    prices = (
                        batch[fuel].to_numpy(zero_copy_only=False).astype(np.float64)
                    )
                    has_price = ~np.isnan(prices)
                    flat_idx = np.ravel_multi_index(
                        (short_ids % chunk_size, fuel_idx, slot_idx), shape
                    )[has_price]
                    np.add.at(sums.reshape(-1), flat_idx, prices[has_price])
                    np.add.at(counts.reshape(-1), flat_idx, 1)
            with np.errstate(invalid="ignore"):
                matrix = np.divide(sums, counts, out=sums).astype(np.float32)[
                    ids % chunk_size
                ]
            column_names = [
                f"{fuel}_{short_id}" for short_id in ids for fuel in COLUMN_FUELS
            ]
            columns = [
                pa.array(values, from_pandas=True)
                for values in matrix.reshape(len(column_names), -1)
            ]
            table = pa.table(
                [pa.array(slots), *columns], names=["day_hours", *column_names]
            )
            file_name = write_feather(table, output_dir, f"ids-{ids[0]}-{ids[-1]}")
            yield pa.record_batch({"first_id": ids[:1], "name": [file_name]})

        chunked_df = _preaggregate_hot_stations(df).withColumn(
            "piece", col("short_id") - pmod("short_id", chunk_size)
        )
        grouped_blocks = (
            pack_blocks(chunked_df, "piece")
            .repartition(num_tasks, "piece")
            .groupBy("piece")
        )
        written_files = sorted(
            grouped_blocks.applyInArrow(
                write_chunk, "first_id long, name string"
            ).collect()
        )
        return {
            self._piece_of(first_id): [f"{target}/{file_name}"]
            for first_id, file_name in written_files
        }

    def _read(self, paths: list[str]) -> DataFrame:
        def unpivot_chunks(
            file_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in deserialize_feather(file_batches):
                ids = np.unique(
                    [int(name.partition("_")[2]) for name in chunk.column_names[1:]]
                )
                matrix = np.array(
                    [
                        [chunk[f"{fuel}_{short_id}"].to_numpy() for short_id in ids]
                        for fuel in FUELS
                    ]
                )
                station_idx, slot_idx = np.nonzero(~np.isnan(matrix).all(axis=0))
                prices = {
                    fuel: pa.array(values[station_idx, slot_idx], from_pandas=True)
                    for fuel, values in zip(FUELS, matrix)
                }
                yield pa.record_batch(
                    {
                        "day_hours": chunk["day_hours"].to_numpy()[slot_idx],
                        "short_id": ids[station_idx],
                        **prices,
                    }
                )

        return read_binary_files(self.spark, paths).mapInArrow(
            unpivot_chunks, self.schema
        )


def _preaggregate_hot_stations(df: DataFrame) -> DataFrame:
    """Average the rows of hot stations per slot, which bounds chunk size regardless of the number of duplicates."""
    hot_ids = list(find_hot_keys(df, col("short_id")))
    if not hot_ids:
        return df
    is_hot = col("short_id").isin(hot_ids)
    mean_exprs = (avg(nan_to_null(fuel)).cast("float").alias(fuel) for fuel in FUELS)
    return df.filter(~is_hot).unionByName(
        df.filter(is_hot).groupBy("short_id", "day_hours").agg(*mean_exprs)
    )
