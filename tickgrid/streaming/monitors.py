"""Per-station streaming monitors: price bars, reporting sessions and price jump alerts.

State is stored in published tables. Spark's per-key stateful operators would send all ticks of a
hot station to one task, and their watermarks track the maximum event time, which a single tick
with a bad timestamp can advance far into the future.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from tickgrid.functions.clock import MICROS_PER_HOUR, SLOT_DURATION, local_day
from tickgrid.functions.prices import to_mills
from tickgrid.operators.fuels import unpivot_fuels, nullify_non_positive_prices
from tickgrid.operators.sequences import TickSequences
from tickgrid.operators.shuffles import (
    StationCodes,
    repartition_by_day,
    count_rows_per_day,
)
from tickgrid.operators.skew import ROWS_PER_TASK
from tickgrid.operators.ticks import (
    days_late,
    has_required_keys,
    missing_key_reason,
    last_non_null,
    with_sort_key,
)
from tickgrid.runtime import materialize, run_concurrently
from tickgrid.schemas import (
    DATE,
    DOUBLE,
    FUELS,
    TIMESTAMP,
    LONG,
    REJECTED_TICKS_SCHEMA,
    STRING,
    build_schema,
)
from tickgrid.sources.published import (
    CompressedParquetTable,
    ParquetTable,
    Partitioning,
)
from tickgrid.streaming.job import StreamJob

MAX_DAYS_LATE = 2
SESSION_GAP_MICROS = 3 * MICROS_PER_HOUR
JUMP_THRESHOLD_MILLS = 50

_BAR_STRUCT = build_schema(
    n=LONG,
    total=DOUBLE,
    low=DOUBLE,
    high=DOUBLE,
    last=build_schema(tick_time=TIMESTAMP, tick_id=LONG, price=DOUBLE),
)
BARS_SCHEMA = build_schema(
    station_uuid=STRING, slot_start=TIMESTAMP, **dict.fromkeys(FUELS, _BAR_STRUCT)
)
_BAR_KEY = ["station_uuid", "slot_start"]
SESSIONS_SCHEMA = build_schema(
    station_uuid=STRING, first_tick=TIMESTAMP, last_tick=TIMESTAMP, n_ticks=LONG
)
ALERTS_SCHEMA = build_schema(
    tick_id=LONG,
    fuel=STRING,
    station_uuid=STRING,
    old_price=DOUBLE,
    new_price=DOUBLE,
    change_mills=LONG,
)
_QUOTE_STRUCT = build_schema(
    tick_time=TIMESTAMP, file_day=DATE, tick_id=LONG, price=DOUBLE
)
ACCEPTED_QUOTES_SCHEMA = build_schema(
    station_uuid=STRING, **dict.fromkeys(FUELS, _QUOTE_STRUCT)
)


class SlotBars(StreamJob):
    """Maintains half-hour price bars. Ticks with missing keys or more than two file days late are quarantined."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partitioning = Partitioning("day", local_day("slot_start"), gather=False)
        self.bars = CompressedParquetTable(
            spark, f"{root}/bars", BARS_SCHEMA, partitioning, order=_BAR_KEY
        )
        self.set_aside = ParquetTable(spark, f"{root}/set_aside", REJECTED_TICKS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "reason", missing_key_reason().when(days_late() > MAX_DAYS_LATE, "too late")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        is_valid = col("reason").isNull()
        run_concurrently(
            self.spark,
            lambda: self.bars.replace_partitions(
                self._updated_days(batch_df.filter(is_valid)), batch_id=batch_id
            ),
            lambda: self.set_aside.append(
                batch_df.filter(~is_valid), batch_id=batch_id
            ),
        )

    def result(self) -> DataFrame:
        def build_output_columns(fuel: str) -> list[Column]:
            bar = col(fuel)
            return [
                col("slot_start"),
                bar.n.alias("n_prices"),
                (bar.total / bar.n).alias("mean_price"),
                bar.low.alias("low_price"),
                bar.high.alias("high_price"),
                bar.last.price.alias("last_price"),
            ]

        return unpivot_fuels(
            self.bars.read(), ["station_uuid"], build_output_columns
        ).filter(col("n_prices") > 0)

    def _updated_days(self, ticks_df: DataFrame) -> DataFrame:
        """Return all bars in the day partitions affected by ``ticks_df``, with those ticks merged in.

        Bars are much wider than ticks, so bars for new days are written without another shuffle.
        """
        ticks_df, day_col = nullify_non_positive_prices(ticks_df).select(
            "station_uuid", "tick_time", "tick_id", *FUELS
        ), local_day("tick_time")
        codes, rows_per_day = run_concurrently(
            self.spark,
            lambda: StationCodes.of(ticks_df),
            lambda: count_rows_per_day(ticks_df, day_col),
        )
        rows_per_existing_day = {
            day: rows_per_day.pop(day)
            for day in self.bars.version().parts
            if day in rows_per_day
        }
        if not rows_per_existing_day:
            return self._bars(ticks_df, codes, rows_per_day)

        is_existing_day = day_col.isin(
            [lit(day).cast("date") for day in rows_per_existing_day]
        )
        incoming_df = self._bars(
            ticks_df.filter(is_existing_day), codes, rows_per_existing_day
        )
        incoming_df = incoming_df.withColumnsRenamed(
            {fuel: f"{fuel}_new" for fuel in FUELS}
        )
        joined_df = incoming_df.join(
            self.bars.read(rows_per_existing_day), _BAR_KEY, "full"
        )
        merged_df = joined_df.select(
            *_BAR_KEY, *(self._merged(col(f), col(f"{f}_new")).alias(f) for f in FUELS)
        )
        return self._bars(
            ticks_df.filter(~is_existing_day), codes, rows_per_day
        ).unionByName(merged_df)

    def _bars(
        self, ticks_df: DataFrame, codes: StationCodes, rows_per_day: dict[str, int]
    ) -> DataFrame:
        epoch_seconds = unix_seconds("tick_time")
        slot_start = timestamp_seconds(
            epoch_seconds - pmod(epoch_seconds, SLOT_DURATION.seconds)
        )
        repartitioned_df = repartition_by_day(
            codes.encode(ticks_df),
            local_day("tick_time"),
            rows_per_day,
            "station_uuid",
            codes.if_hot(slot_start),
        )
        grouped_ticks = with_sort_key(repartitioned_df).groupBy(
            "share", "station_uuid", slot_start.alias("slot_start")
        )
        return codes.decode(
            grouped_ticks.agg(*(self._bar(fuel).alias(fuel) for fuel in FUELS)).drop(
                "share"
            )
        )

    @staticmethod
    def _bar(fuel: str) -> Column:
        ordering_cols = (
            last_non_null(fuel, name).alias(name) for name in ("tick_time", "tick_id")
        )
        last_quote = struct(*ordering_cols, last_non_null(fuel).alias("price"))
        agg_fns = {"n": count, "total": F.sum, "low": F.min, "high": F.max}
        return struct(
            *(agg_fn(fuel).alias(name) for name, agg_fn in agg_fns.items()),
            last_quote.alias("last"),
        )

    @staticmethod
    def _merged(existing_bar: Column, incoming_bar: Column) -> Column:
        def null_safe_add(a: Column, b: Column) -> Column:
            return coalesce(a + b, a, b)

        merge_fns = {
            "n": null_safe_add,
            "total": null_safe_add,
            "low": least,
            "high": greatest,
            "last": greatest,
        }
        return struct(
            *(
                merge_fn(existing_bar[name], incoming_bar[name]).alias(name)
                for name, merge_fn in merge_fns.items()
            )
        )


class ReportingSessions(StreamJob):
    """Sessionizes each station's ticks with a three-hour inactivity gap. A late tick can merge two sessions.

    Sessions are stored split by week, so a tick rewrites only its own week's partition, regardless of
    its age or the session's length. :meth:`result` merges sessions that span week boundaries.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        partitioning = Partitioning("week", self._week_of(col("last_tick")))
        self.sessions = ParquetTable(
            spark, f"{root}/sessions", SESSIONS_SCHEMA, partitioning
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_required_keys()).select("station_uuid", "tick_time")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        incoming_df = materialize(self._runs(batch_df))
        combined_df = incoming_df.union(
            self.sessions.read(self.sessions.partitions_of(incoming_df))
        )
        weekly_sessions_df = self._join_close_runs(
            combined_df.withColumn("week", self._week_of(col("last_tick"))), "week"
        )
        self.sessions.replace_partitions(weekly_sessions_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._join_close_runs(self.sessions.read()).select(
            *SESSIONS_SCHEMA.names
        )

    def _runs(self, ticks_df: DataFrame) -> DataFrame:
        """Sessionize ``ticks_df`` per week in a single shuffle. Sessions of hot stations remain split by time bucket."""
        # Ticks in the same gap-sized bucket share a session, so pre-aggregating leaves about eight rows per station and day.
        codes = StationCodes.of(ticks_df)
        time_bucket = floor(unix_micros("tick_time") / SESSION_GAP_MICROS)
        week_col = self._week_of(col("tick_time")).alias("week")
        salt_cols = {"cut": codes.if_hot(time_bucket)} if codes.hot else {}
        repartitioned_df = (
            codes.encode(ticks_df)
            .withColumns(salt_cols)
            .repartition(codes.tasks, "station_uuid", *salt_cols)
        )
        buckets_df = repartitioned_df.groupBy(
            "station_uuid", *salt_cols, week_col, time_bucket
        ).agg(
            F.min("tick_time").alias("first_tick"),
            F.max("tick_time").alias("last_tick"),
            count("*").alias("n_ticks"),
        )
        return codes.decode(
            self._join_close_runs(buckets_df, *salt_cols, "week").select(
                *SESSIONS_SCHEMA.names
            )
        )

    @staticmethod
    def _week_of(timestamp_col: Column) -> Column:
        return trunc(local_day(timestamp_col), "week")

    @staticmethod
    def _join_close_runs(sessions_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy("station_uuid", *partition_cols).orderBy(
            "first_tick"
        )
        prev_end_micros = F.max(unix_micros("last_tick")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "is_fresh",
                unix_micros("first_tick") - prev_end_micros > SESSION_GAP_MICROS,
            )
            .withColumn("session", count_if("is_fresh").over(window))
            .groupBy("station_uuid", *partition_cols, "session")
            .agg(
                F.min("first_tick").alias("first_tick"),
                F.max("last_tick").alias("last_tick"),
                F.sum("n_ticks").alias("n_ticks"),
            )
        )


class JumpAlerts(StreamJob):
    """Emits an alert when a station's price changes by five cents or more in a single update.

    Prices are processed in arrival order, skipping any that are older than the last accepted one. The last
    accepted price is therefore the latest by event time, computed as a running maximum without iteration.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_task: int = ROWS_PER_TASK
    ):
        super().__init__(spark, root)
        self.alerts = ParquetTable(spark, f"{root}/alerts", ALERTS_SCHEMA)
        self.accepted = ParquetTable(spark, f"{root}/accepted", ACCEPTED_QUOTES_SCHEMA)
        self.rows_per_task = rows_per_task

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = nullify_non_positive_prices(stream_df.filter(has_required_keys()))
        return valid_df.select(
            "station_uuid", "tick_time", "file_day", "tick_id", *FUELS
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.accepted.has_batch(batch_id):
            return
        jumps_and_state_df = materialize(self._jumps_and_newest(batch_df))
        jumps_df = unpivot_fuels(
            jumps_and_state_df,
            ["tick_id", "station_uuid"],
            lambda fuel: [col(f"{fuel}_jump").alias("jump")],
        )
        self.alerts.append(
            jumps_df.filter(col("jump").isNotNull()).select("*", "jump.*"),
            batch_id=batch_id,
        )

        # Write the state last so that a retried batch still reads the previous state.
        latest_quotes_df = (
            jumps_and_state_df.filter("is_last")
            .groupBy("station_uuid")
            .agg(*(F.max(fuel).alias(fuel) for fuel in FUELS))
        )
        self.accepted.replace(latest_quotes_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _jumps_and_newest(self, batch_df: DataFrame) -> DataFrame:
        """Return ticks with a ``{fuel}_jump``, plus each block's last row with its latest accepted quotes, in one scan."""
        # State rows have a null top-level file day, so they sort before the batch's rows.
        state_df = self.accepted.read().select(
            "station_uuid", struct(*FUELS).alias("remembered")
        )
        ticks_df = batch_df.unionByName(state_df, allowMissingColumns=True)
        codes = StationCodes.of(ticks_df, self.rows_per_task)
        ticks_df = codes.encode(ticks_df)
        sequences = TickSequences.by_arrival(ticks_df, self.rows_per_task)
        quotes_df = sequences.gather(ticks_df, codes.tasks).withColumns(
            {fuel: self._quote(fuel) for fuel in FUELS}
        )
        with_previous_df = sequences.greatest_so_far(
            quotes_df, {f"{fuel}_before": col(fuel) for fuel in FUELS}
        )

        jump_cols = {
            f"{fuel}_jump": self._jump(col(f"{fuel}_before"), col(fuel))
            for fuel in FUELS
        }
        latest_quote_cols = (
            when(col("is_last"), greatest(fuel, f"{fuel}_before")).alias(fuel)
            for fuel in FUELS
        )
        flagged_df = with_previous_df.withColumns(
            {"is_last": sequences.ends_block(), **jump_cols}
        )
        jumps_and_state_df = flagged_df.filter(
            col("is_last") | coalesce(*jump_cols).isNotNull()
        )
        return codes.decode(
            jumps_and_state_df.select(
                "station_uuid", "tick_id", "is_last", *jump_cols, *latest_quote_cols
            )
        )

    @staticmethod
    def _quote(fuel: str) -> Column:
        """Build a struct of the sort keys followed by the price, so that the maximum is the last accepted quote."""
        quote = struct("tick_time", "file_day", "tick_id", col(fuel).alias("price"))
        return when(col(fuel).isNotNull(), quote).otherwise(col("remembered")[fuel])

    @staticmethod
    def _jump(old_quote: Column, new_quote: Column) -> Column:
        change_mills = when(
            new_quote.tick_time >= old_quote.tick_time,
            to_mills(new_quote.price) - to_mills(old_quote.price),
        )
        jump = struct(
            old_quote.price.alias("old_price"),
            new_quote.price.alias("new_price"),
            change_mills.alias("change_mills"),
        )
        return when(F.abs(change_mills) >= JUMP_THRESHOLD_MILLS, jump)
