"""Corpus preprocessing pipeline: language ID, quality filtering, line and near-duplicate removal, packing.

Every stage takes a session, the previous stage's output and the corpus directory. All stages except
the last return the ``documents`` columns, recomputing ``n_chars`` if they modify the text; any other
columns are dropped. See the operators' docstrings for how nulls, duplicate rows and ties are
handled. An empty input produces no sequences.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickgrid.llm.language_id import fit_language_model, filter_identified_documents
from tickgrid.llm.line_dedup import drop_repeated_lines
from tickgrid.llm.quality_rules import clean_and_filter_documents
from tickgrid.llm.queries import build_training_sequences
from tickgrid.llm.simhash import drop_near_duplicates
from tickgrid.llm.tables import DOCUMENT_COLUMNS, Corpus
from tickgrid.runtime import materialize_with_cleanup


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents in no recognised language."""
    return filter_identified_documents(
        docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs)
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, repetitive or lose too much in cleaning."""
    return _recompute_n_chars(
        clean_and_filter_documents(docs.select(*DOCUMENT_COLUMNS))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in five or more documents, keeping each in only one document."""
    return _recompute_n_chars(drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of four-word shingles, linked at Hamming distance <= 4)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    return build_training_sequences(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the corpus's training sequences, materializing each stage as Parquet in the shared directory."""
    df = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        df = materialize_with_cleanup(spark, partial(stage, spark, df, sf_dir))
    return df


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
