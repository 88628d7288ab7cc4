"""Input tables for the analyses, stored as Parquet files or folders under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickgrid import schemas


@dataclass(frozen=True)
class InputTables:
    """Reader for a folder with one ``{table_name}.parquet`` per table. Schemas are explicit, never inferred."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def ticks(self) -> DataFrame:
        """Raw records from the daily price files, typed but not cleaned."""
        return self._read("price_ticks", schemas.TICKS_SCHEMA)

    @property
    def snapshots(self) -> DataFrame:
        """Records from the daily station snapshots."""
        return self._read("station_snapshots", schemas.SNAPSHOTS_SCHEMA)

    @property
    def prices(self) -> DataFrame:
        """The half-hourly price table from previous loads."""
        return self._read("stored_prices", schemas.PRICES_SCHEMA)

    @property
    def stations(self) -> DataFrame:
        """The station dimension from previous loads."""
        return self._read("stored_stations", schemas.STATIONS_SCHEMA)

    @property
    def weekly(self) -> DataFrame:
        """The weekly price table from previous loads."""
        return self._read("stored_weekly", schemas.WEEKLY_SCHEMA)

    @property
    def feed_files(self) -> DataFrame:
        """The file paths and header lines of an archived landing folder."""
        return self._read("feed_files", schemas.FEED_FILES_SCHEMA)

    @property
    def feed_lines(self) -> DataFrame:
        """The data lines of the archived files, excluding headers."""
        return self._read("feed_lines", schemas.FEED_LINES_SCHEMA)
