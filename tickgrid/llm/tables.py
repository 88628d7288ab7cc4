"""Schemas and readers for a corpus's input tables, stored as Parquet files or directories under one root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

DOCUMENT_COLUMNS = tuple(field.split()[0] for field in DOCUMENTS_SCHEMA.split(","))


@dataclass(frozen=True)
class Corpus:
    """A directory containing one ``{table}.parquet`` per table. Columns outside the declared schema are not read."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Plain-text documents with an optional language label."""
        return self._read("documents", DOCUMENTS_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """Raw web pages."""
        return self._read("pages", PAGES_SCHEMA)

    @property
    def conversations(self) -> DataFrame:
        """Conversation messages, numbered chronologically by ``turn``."""
        return self._read("conversations", CONVERSATIONS_SCHEMA)
