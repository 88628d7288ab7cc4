import pytest

import corpus_pipeline
from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tickgrid.llm.bpe_codec import decode
from tickgrid.llm.queries import BYTE_VOCABULARY
from tickgrid.llm.tables import DOCUMENTS_SCHEMA
from tickgrid.llm.vocabulary import Vocabulary

FOOTER = "This made-up footer stands below many of the documents."


def documents(spark, rows):
    """Create a documents DataFrame. Rows with a null id or text get nulls in the remaining columns."""
    records = (
        (
            (doc_id, text, "en", "web", len(text))
            if None not in (doc_id, text)
            else (doc_id, text)
        )
        for doc_id, text in rows
    )
    return table(spark, records, DOCUMENTS_SCHEMA)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    bodies = {doc_id: generate_text(doc_id, 60) for doc_id in range(1, 6)}
    rows = [
        (doc_id, f"Home | Shop | Help\n{body}\n{FOOTER}")
        for doc_id, body in bodies.items()
    ]
    rows += [
        (6, "123 456"),
        (7, f"{generate_text(7, 60).replace(' ', '### ')}\n{FOOTER}"),
        (8, bodies[1]),
        (9, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    sequences = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    token_ids_by_doc = {
        row.doc_id: b"".join(seq.ids for seq in sequences if seq.doc_id == row.doc_id)
        for row in sequences
    }
    without_eos_df = table(
        spark,
        [(doc_id, ids[:-4]) for doc_id, ids in token_ids_by_doc.items()],
        "doc_id bigint, ids binary",
    )
    texts = dict(
        decode(without_eos_df, Vocabulary.load(BYTE_VOCABULARY))
        .select("doc_id", "decoded")
        .collect()
    )
    assert texts == bodies | {5: f"{bodies[5]}\n{FOOTER}"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    docs = documents(spark, edge_case_rows())
    conflicting_df = with_conflicting_columns(
        docs, "lang_pred", "score", "kept", "n_lines", "fingerprint", "ids", "start"
    )
    result = stage(spark, conflicting_df, "unused")
    rows = result.collect()
    if name == "packing":
        assert sum(row.start == 0 for row in rows) == len(edge_case_rows())
    else:
        assert result.dtypes == docs.dtypes
        assert {
            generate_text(1, 60_000),
            generate_text(2, 50),
            generate_text(3, 40),
            generate_text(4, 30),
        } <= {row.text for row in rows}
    assert stage(spark, documents(spark, []), "unused").collect() == []
