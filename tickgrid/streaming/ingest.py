"""Streaming jobs that build the base tables: typed ticks, deduplicated ticks, stations and half-hourly prices."""

import logging
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    unix_date,
)

from tickgrid.functions.clock import DAY, day_of, local_day
from tickgrid.operators.dimension import extend_dimension, build_station_id_lookup
from tickgrid.operators.fuels import nullify_nan_prices
from tickgrid.operators.resample import fill_opening_hours, aggregate_station_slots
from tickgrid.operators.shuffles import (
    StationCodes,
    repartition_by_day,
    count_rows_per_day,
)
from tickgrid.operators.skew import fits_broadcast
from tickgrid.operators.ticks import (
    REPORT_COLUMNS,
    days_late,
    has_required_keys,
    missing_key_reason,
)
from tickgrid.plans.daily import days_after, update_stations
from tickgrid.plans.warehouse import Warehouse
from tickgrid.runtime import materialize, run_concurrently
from tickgrid.schemas import (
    DATE,
    LONG,
    REJECTED_TICKS_SCHEMA,
    STATIONS_SCHEMA,
    TICKS_SCHEMA,
    select_fields,
    build_schema,
)
from tickgrid.sources.landing import PRICE_FILES, QUARANTINE, first_lines, parse_lines
from tickgrid.sources.published import (
    CompressedParquetTable,
    ParquetTable,
    Partitioning,
)
from tickgrid.streaming.inbox import Inbox
from tickgrid.streaming.job import StreamJob

log = logging.getLogger(__name__)

TYPED_LINES_SCHEMA = build_schema(
    build_schema(file_day=DATE, line_no=LONG), PRICE_FILES.schema
)
CLEAN_TICKS_SCHEMA = select_fields(
    TICKS_SCHEMA,
    "tick_id",
    "file_day",
    "tick_time",
    "station_uuid",
    "diesel",
    "e5",
    "e10",
)
DATED_STATIONS_SCHEMA = build_schema(
    build_schema(short_id=LONG, first_date=DATE), STATIONS_SCHEMA[1:]
)


class FeedIngest(StreamJob):
    """Parses incoming price files into typed ticks and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partitioning = Partitioning("day", col("file_day"), gather=False)
        self.ticks = ParquetTable(
            spark, f"{root}/ticks", TYPED_LINES_SCHEMA, partitioning
        )
        self.quarantine = ParquetTable(spark, f"{root}/quarantine", QUARANTINE)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        parsed = parse_lines(batch_df, first_lines(batch_df), PRICE_FILES)
        run_concurrently(
            self.spark,
            lambda: self.ticks.append(parsed.good, batch_id=batch_id),
            lambda: self.quarantine.append(parsed.bad, batch_id=batch_id),
        )

    def result(self) -> DataFrame:
        """Return control totals per file day across the tick and quarantine tables."""
        lines_df = self.ticks.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines_df.groupBy("file_day").agg(
            count_if(col("reason").isNull()).alias("n_good"),
            count("reason").alias("n_bad"),
            F.max("tick_time").alias("newest_tick"),
            F.sum("e10").alias("e10_sum"),
        )


class TickDeduplication(StreamJob):
    """Deduplicates ticks, keeping the first occurrence of each report.

    Duplicates can arrive arbitrarily late, so a watermark could never expire state. The output table
    serves as the state instead: duplicates share a local day, so only the batch's day partitions are read.
    From those, only the rows matching a late tick's station and timestamp are shuffled.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partitioning = Partitioning("day", local_day("tick_time"), gather=False)
        self.ticks = CompressedParquetTable(
            spark,
            f"{root}/ticks",
            CLEAN_TICKS_SCHEMA,
            partitioning,
            order=["station_uuid", "tick_time"],
        )
        self.quarantine = ParquetTable(
            spark, f"{root}/quarantine", REJECTED_TICKS_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        rejected_df = batch_df.filter(~has_required_keys()).withColumn(
            "reason", missing_key_reason()
        )
        run_concurrently(
            self.spark,
            lambda: self.ticks.append(
                self._unseen_reports(batch_df.filter(has_required_keys())),
                batch_id=batch_id,
            ),
            lambda: self.quarantine.append(rejected_df, batch_id=batch_id),
        )

    def result(self) -> DataFrame:
        return self.ticks.read()

    def possible_originals(self, ticks_df: DataFrame) -> DataFrame:
        """Return the stored reports that match a row of ``ticks_df`` on station and timestamp."""
        stored_days = self.ticks.version().parts
        overlapping_days = (
            [day for day in self.ticks.partitions_of(ticks_df) if day in stored_days]
            if stored_days
            else []
        )
        if not overlapping_days:
            return self.ticks.read([])
        join_keys = ["station_uuid", "tick_time"]
        is_late = local_day("tick_time").cast("string").isin(overlapping_days)
        late_keys_df = materialize(
            ticks_df.filter(is_late).select(join_keys).distinct()
        )
        return self.ticks.read(overlapping_days).join(
            broadcast(late_keys_df) if fits_broadcast(late_keys_df) else late_keys_df,
            join_keys,
            "left_semi",
        )

    def _unseen_reports(self, ticks_df: DataFrame) -> DataFrame:
        day_col = local_day("tick_time")
        codes, rows_per_day, existing_df = run_concurrently(
            self.spark,
            lambda: StationCodes.of(ticks_df),
            lambda: count_rows_per_day(ticks_df, day_col),
            lambda: self.possible_originals(ticks_df).withColumn("is_seen", lit(True)),
        )
        combined_df = codes.encode(
            nullify_nan_prices(ticks_df).unionByName(
                existing_df, allowMissingColumns=True
            )
        )
        combined_df = repartition_by_day(
            combined_df,
            day_col,
            rows_per_day,
            "station_uuid",
            codes.if_hot(col("tick_time")),
        )
        # Pack file day and tick id into one decimal to allow hash aggregation; a struct would force sort aggregation.
        arrival_order = unix_date("file_day") * lit(Decimal(2**64)) + col("tick_id")
        deduplicated_df = combined_df.groupBy("share", *REPORT_COLUMNS).agg(
            F.min("file_day").alias("file_day"),
            min_by("tick_id", arrival_order).alias("tick_id"),
            count("is_seen").alias("n_seen"),
        )
        return codes.decode(deduplicated_df.filter(col("n_seen") == 0))


class StationUpsert(StreamJob):
    """Upserts the station dimension. Ids are assigned by first listing date, so they do not depend on batching."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.stations = ParquetTable(spark, f"{root}/stations", DATED_STATIONS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("openingtimes_json")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.stations.replace(
            extend_dimension(self.stations.read(), batch_df, by_first_date=True),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.stations.read()


class DailyIngest(StreamJob):
    """Streaming version of the daily load: updates a warehouse's prices and stations from each day's ticks.

    Each day is built only from its own tick file and station list, so the result does not depend on
    batching. If a day's ticks arrive before its list is in ``station_lists``, the job fails before any
    write and reports the day. Restarting it once the list is available retries the same batch.
    With ``skip_incomplete_days``, such days are skipped with a warning. Days that are already loaded
    are always skipped with a warning.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        station_lists: Inbox,
        skip_incomplete_days: bool = False,
    ):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse
        self.station_lists = station_lists
        self.skip_incomplete_days = skip_incomplete_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*CLEAN_TICKS_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_days = {
            day for (day,) in batch_df.select("file_day").distinct().collect()
        }
        if not batch_days or self.warehouse.prices.has_batch(batch_id):
            return
        load_range = days_after(self.warehouse.newest_slot(), max(batch_days) + DAY)
        pending_days = {day for day in batch_days if day >= load_range.start}
        if pending_days != batch_days:
            log.warning(
                "ticks of %s arrived, but all days before %s are loaded already",
                min(batch_days),
                load_range.start,
            )
        if not pending_days:
            return
        self._require_lists(pending_days)

        snapshots_df = self.station_lists.read(load_range)
        stations_df = update_stations(
            self.warehouse, snapshots_df, by_first_date=True, batch_id=batch_id
        )
        listed_days_df = snapshots_df.groupBy("uuid").agg(
            collect_set("snapshot_date").alias("listed_days")
        )
        on_time_df = batch_df.filter(days_late() == 0)
        id_lookup = build_station_id_lookup(
            stations_df.join(listed_days_df, "uuid"), "listed_days"
        )
        slots_df = aggregate_station_slots(
            on_time_df, id_lookup, codes=StationCodes.of(batch_df)
        )
        new_prices_df = fill_opening_hours(
            slots_df.filter(array_contains("listed_days", day_of())), across_days=False
        )
        self.warehouse.prices.append(new_prices_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.prices.read()

    def _require_lists(self, days: set[date]) -> None:
        if missing_days := ", ".join(
            map(str, sorted(days.difference(self.station_lists.days())))
        ):
            if not self.skip_incomplete_days:
                raise FileNotFoundError(
                    f"no station list in {self.station_lists.folder.uri} for {missing_days}"
                )
            log.warning(
                "the ticks of %s are passed over, as there is no station list for them",
                missing_days,
            )
