import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import edge_case_rows, table, sort_rows, with_conflicting_columns
from tickgrid.llm import queries
from tickgrid.llm.packing import pack_sequences, write_buckets
from tickgrid.llm.tables import Corpus
from tickgrid.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary


def reference_pack(tokenizer, rows, max_length, end_id):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id],
            TOKEN_ID_DTYPE,
        )
        start, length = 0, max_length
        while start < len(ids):
            while start + length > len(ids):
                length //= 2
            yield doc_id, len(ids), start, length, ids[start : start + length].tobytes()
            start += length


def test_splits_edge_case_rows_into_power_of_two_sequences_numbered_by_bucket(
    spark, vocabulary, library
):
    docs = with_conflicting_columns(
        table(spark, edge_case_rows()),
        "ids",
        "start",
        "length",
        "bucket",
        "sequence_id",
    )
    sequences = sorted(
        pack_sequences(docs, vocabulary, max_length=64, end_id=7).collect(),
        key=lambda row: row.sequence_id,
    )
    actual = (
        (row.doc_id, row.doc_tokens, row.start, row.length, row.ids)
        for row in sequences
    )
    assert sort_rows(actual) == sort_rows(
        reference_pack(library, edge_case_rows(), 64, 7)
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [2**row.bucket for row in sequences] == sorted(
        row.length for row in sequences
    )


def test_splits_at_max_length_boundary_and_writes_one_partition_per_bucket(
    spark, tmp_path
):
    docs = table(
        spark,
        [(n_tokens, " a" * (n_tokens - 1)) for n_tokens in (1023, 1024, 1025, 2048)],
    )
    write_buckets(
        pack_sequences(docs, Vocabulary.load(queries.BYTE_VOCABULARY)),
        str(tmp_path / "sequences"),
    )
    lengths = {}
    for row in (
        spark.read.parquet(str(tmp_path / "sequences")).orderBy("start").collect()
    ):
        lengths.setdefault(row.doc_id, []).append(row.length)
    assert lengths == {
        1023: [512, 256, 128, 64, 32, 16, 8, 4, 2, 1],
        1024: [1024],
        1025: [1024, 1],
        2048: [1024, 1024],
    }
    assert len(list(tmp_path.glob("sequences/length=*"))) == 11


def test_handles_empty_input_and_max_length_edge_cases(spark):
    vocabulary = Vocabulary.load(queries.BYTE_VOCABULARY)
    assert pack_sequences(table(spark, []), vocabulary).collect() == []
    assert sorted(
        row.start
        for row in pack_sequences(table(spark, [(1, "a b")]), vocabulary, 1).collect()
    ) == [0, 1, 2]
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(table(spark, []), vocabulary, 1000)


def test_query_returns_metadata_for_every_sequence(spark, corpus_dir):
    tokenizer = Tokenizer.from_str(Vocabulary.load(queries.BYTE_VOCABULARY).definition)
    rows = Corpus(spark, corpus_dir).documents.select("doc_id", "text").collect()
    expected = (
        (*metadata, zlib.crc32(ids), 0)
        for *metadata, ids in reference_pack(tokenizer, rows, 1024, 0)
    )
    columns = ["doc_id", "doc_tokens", "start", "length", "ids_crc32", "offset"]
    assert sort_rows(
        queries.packed_sequences(spark, corpus_dir).select(columns).collect()
    ) == sort_rows(expected)
