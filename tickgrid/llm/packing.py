"""Build training sequences that need no padding and never cross document boundaries.

Implements dataset decomposition (Pouransari et al., NeurIPS 2024): a document of 1,300 tokens
becomes sequences of 1,024, 256, 16 and 4, and each batch is sampled from sequences of one length.
"""

import struct
from collections.abc import Callable
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    concat,
    count,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer

from tickgrid.llm.texts import map_arrow_chunks, evaluate_once, sanitized_text
from tickgrid.llm.vocabulary import (
    BYTE_LEVEL_SPLIT_PATTERN,
    TOKEN_ID_DTYPE,
    Vocabulary,
    token_bytes,
)
from tickgrid.llm.words import map_words, remembering
from tickgrid.operators.skew import lookup_join
from tickgrid.runtime import materialize


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into sequences with power-of-two lengths.

    Each row is one sequence: ``doc_id``, ``doc_tokens``, its ``start`` in the document, its
    ``length``, its ``bucket`` (log2 of the length) and its ``ids`` as little-endian unsigned 32-bit
    integers. ``sequence_id`` is contiguous from 0 and ordered by bucket, shortest first.

    Null or empty text yields one sequence containing only ``end_id``. Long texts are not truncated.
    ``doc_id`` may be null or duplicated: every row gets its own sequences. Other columns are ignored.
    Token data is never shuffled.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    token_ids = map_arrow_chunks(
        sanitized_text(), partial(_make_tokenizer, vocabulary), "binary"
    )
    tokenized = docs.select(
        "doc_id", concat(token_ids, lit(_ids_to_bytes([end_id]))).alias("document")
    )
    sequences = tokenized.select(
        "doc_id",
        inline(
            evaluate_once(
                col("document"), partial(_split_into_sequences, max_length=max_length)
            )
        ),
    )
    return _assign_bucket_indices(
        sequences.withColumn("bucket", bit_count(col("length") - 1)),
        max_length.bit_length(),
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by length to a new directory, so that a trainer can read each bucket separately."""
    sequences.write.partitionBy("length").parquet(output_dir)


def _split_into_sequences(ids: Column, max_length: int) -> Column:
    """Split ``ids`` into full-length sequences, followed by one sequence per set bit of the remaining length."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    n_tokens = floor(F.length(ids) / bytes_per_token)
    powers = lit(
        [max_length >> shift for shift in range(1, max_length.bit_length())]
    ).cast("array<bigint>")
    full_lengths = array_repeat(
        lit(max_length).cast("bigint"), floor(n_tokens / max_length).cast("int")
    )
    lengths = concat(
        full_lengths, F.filter(powers, lambda power: n_tokens.bitwiseAND(power) != 0)
    )

    def build_sequence(length: Column, index: Column) -> Column:
        start = when(length == max_length, index * length).otherwise(
            n_tokens - n_tokens % (2 * length)
        )
        content = substring(
            ids,
            (start * bytes_per_token + 1).cast("int"),
            (length * bytes_per_token).cast("int"),
        )
        return F.struct(
            n_tokens.alias("doc_tokens"),
            start.alias("start"),
            length.alias("length"),
            content.alias("ids"),
        )

    return transform(lengths, build_sequence)


def _assign_bucket_indices(sequences: DataFrame, n_buckets: int) -> DataFrame:
    """Assign ``sequence_id`` by numbering rows within each partition and adding an offset per bucket and partition.

    The numbered rows are materialized, so recomputation after an executor loss cannot invalidate the counts.
    """
    row_id_columns = {
        "_part": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    numbered = materialize(
        sequences.sortWithinPartitions("bucket", "doc_id", "start").withColumns(
            row_id_columns
        )
    )
    partition_stats = materialize(
        numbered.groupBy("bucket", "_part").agg(
            F.min("_row").alias("first"), count("*").alias("n")
        )
    )

    bucket_sizes = dict(partition_stats.groupBy("bucket").sum("n").collect())
    bucket_start = lit(
        [0, *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(n_buckets))]
    )[col("bucket")]
    partition_start = F.sum("n").over(
        Window.partitionBy("bucket").orderBy("_part")
    ) - col("n")
    offsets = partition_stats.select(
        "bucket",
        "_part",
        (bucket_start + partition_start - col("first")).alias("_shift"),
    )

    with_offsets = lookup_join(numbered, offsets, ["bucket", "_part"], row_id="_row")
    return with_offsets.select(
        (col("_row") + col("_shift")).alias("sequence_id"), *sequences.columns
    )


def _make_tokenizer(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    hf_tokenizer = Tokenizer.from_str(vocabulary.definition)
    tiktoken_encoding = _build_tiktoken_encoding(vocabulary)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()

    def encode_with_hf(word: str) -> bytes:
        return _ids_to_bytes(hf_tokenizer.encode(word, add_special_tokens=False).ids)

    def encode_with_tiktoken(word: str) -> bytes:
        return _ids_to_bytes(tiktoken_encoding.encode_ordinary(word))

    @remembering
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            vocabulary.map_common(
                words,
                encode_with_tiktoken if tiktoken_encoding else encode_with_hf,
                encode_with_hf,
            ),
            pa.binary(),
        )

    return lambda texts: pc.binary_join(map_words(texts, encode_words), b"")


def _build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding, which is several times faster, or return None if unsupported."""
    settings = vocabulary.settings
    merged_ids = [vocabulary.ids[token] for token in vocabulary.merged.values()]
    has_unsupported_options = settings["normalizer"] or settings["model"].get(
        "end_of_word_suffix"
    )
    is_plain_bpe = len(settings["model"]["vocab"]) == 256 + len(
        merged_ids
    ) and merged_ids == sorted(merged_ids)
    if (
        has_unsupported_options
        or not is_plain_bpe
        or settings["pre_tokenizer"]["type"] != "ByteLevel"
    ):
        return None
    ranks = {
        token_bytes(token): token_id
        for token, token_id in settings["model"]["vocab"].items()
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
