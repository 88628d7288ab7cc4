"""Queries that run the operators with production settings on the full tables of a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from tickgrid.llm.bpe_codec import decode, encode
from tickgrid.llm.language_id import fit_language_model, identify_languages
from tickgrid.llm.line_dedup import drop_repeated_lines
from tickgrid.llm.packing import pack_sequences
from tickgrid.llm.quality_rules import WORD_STATISTICS, assess_quality
from tickgrid.llm.simhash import find_near_duplicate_groups
from tickgrid.llm.tables import Corpus
from tickgrid.llm.token_counts import count_tokens
from tickgrid.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from tickgrid.llm.vocabulary import Vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
# The crawl's URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return evaluate_url_rules(Corpus(spark, data_dir).pages, rules).drop("url")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY)
    decoded = decode(encode(Corpus(spark, data_dir).documents, vocabulary), vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", _sha256("ids", "ids"), _sha256("decoded", "decoded")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source document and token span of each training sequence."""
    return build_training_sequences(Corpus(spark, data_dir).documents).drop("ids")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences with a checksum of their ids. Each span fills its sequence, so ``offset`` is always 0."""
    sequences = pack_sequences(docs, Vocabulary.load(BYTE_VOCABULARY), CONTEXT_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("bigint").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "bucket",
        "ids",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = Corpus(spark, data_dir).documents.withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text", "kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and its near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).documents)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, line removal metrics and keep/drop decision."""
    assessed = assess_quality(Corpus(spark, data_dir).documents)
    cleaning_columns = (
        size("removed_lines").alias("n_removed_lines"),
        "lost_share",
        _sha256("clean_text", "clean"),
    )
    return assessed.select(
        "doc_id", *WORD_STATISTICS, "base_failed", "kept", *cleaning_columns
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    counts = count_tokens(
        Corpus(spark, data_dir).documents, Vocabulary.load(BYTE_VOCABULARY)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _sha256(column: str, prefix: str) -> Column:
    return sha2(column, 256).alias(f"{prefix}_sha256")
