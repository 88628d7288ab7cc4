"""Base class for streaming jobs, providing checkpointing and exactly-once writes."""

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickgrid.runtime import temporary_steps
from tickgrid.sources.folders import HadoopFolder


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    Spark retries the last micro-batch after a failure. To stay idempotent, every write passes a
    ``batch_id``, which the table commits together with the rows and never applies twice. The id
    includes the streaming query id, because batch numbers restart when the checkpoint is reset.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of :meth:`prepare`'s output to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="5 minutes"``."""
        checkpoint_dir = f"{self.root}/progress"

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = json.loads(
                HadoopFolder(self.spark, checkpoint_dir).read_text("metadata")
            )["id"]
            with temporary_steps(self.spark):
                self.apply(batch_df, f"{query_id}:{batch_number}")

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = writer.trigger(**trigger_options) if trigger_options else writer
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Resume the job, process all available data, and stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
