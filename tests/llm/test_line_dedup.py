import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    edge_case_rows,
    settings,
    run_reference_sql,
    table,
    sort_rows,
    with_conflicting_columns,
)
from tickgrid.llm import queries
from tickgrid.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps

COMMON_LINE = "é" * 39 + "x"


def reference_line_dedup(rows, min_chars, min_docs):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("partitions", "batch_rows", "min_docs"),
    [(23, 3, 5), (23, 1000, 40), (2, 1, 2), (5, 7, 1)],
)
def test_matches_reference_across_partition_and_batch_boundaries(
    spark, partitions, batch_rows, min_docs
):
    rng = random.Random(partitions)
    line_pool = [f"line number {n}" for n in range(120)] + ["short", ""]
    weights = [1 / (n + 1) for n in range(120)] + [0.3, 0.3]

    def random_text():
        lines = rng.choices(line_pool, weights, k=rng.randint(1, 8))
        return "\n".join(
            rng.choice([line, line.upper(), f" \t{line}\r"]) for line in lines
        )

    rows = [(n * 7 - 300, random_text()) for n in range(150)]
    rows += rows[:10] * 5
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with settings(spark, conf_overrides):
        result = drop_repeated_lines(table(spark, rows), 10, min_docs).collect()
    assert sort_rows(result) == sort_rows(reference_line_dedup(rows, 10, min_docs))


def test_thresholds_count_characters_and_distinct_documents(spark):
    rare_line = "only four documents have this rather long line"
    rows = [
        (
            n,
            "\n".join(
                [
                    COMMON_LINE,
                    COMMON_LINE[1:],
                    COMMON_LINE,
                    *[rare_line, rare_line] * (n < 4),
                ]
            ),
        )
        for n in range(5)
    ]
    drop_counts_df = drop_repeated_lines(
        table(spark, [*rows, (9, COMMON_LINE.upper())])
    ).select("doc_id", "n_dropped")
    assert dict(drop_counts_df.collect()) == {0: 2, 1: 2, 2: 2, 3: 2, 4: 0, 9: 0}


def test_bitmaps_are_run_length_encoded_without_text(spark):
    rows = [
        (
            1,
            "\n".join(
                [COMMON_LINE, "a", "b", COMMON_LINE, COMMON_LINE, *["c"] * 50_000]
            ),
        ),
        (2, COMMON_LINE),
        (3, COMMON_LINE),
        (4, "d"),
    ]
    bitmaps = build_keep_bitmaps(table(spark, rows), min_docs=3).collect()
    actual = {
        row.document.doc_id: (row.n_dropped, list(map(tuple, row.keep)))
        for row in bitmaps
    }
    assert actual == {1: (3, [(1, 2), (5, 50_000)]), 2: (1, [])}


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, COMMON_LINE),
        (None, f"{COMMON_LINE}\na"),
        (-1, f"b\n{COMMON_LINE}"),
        (-1, "c"),
        (0, COMMON_LINE),
        (0, COMMON_LINE),
    ]
    expected = [
        (None, ""),
        (None, "a"),
        (-1, "b"),
        (-1, "c"),
        (0, COMMON_LINE),
        (0, COMMON_LINE),
    ]
    assert sort_rows(
        row[:2] for row in drop_repeated_lines(table(spark, rows), 40, 4).collect()
    ) == sort_rows(expected)
    assert sort_rows(
        row[:2] for row in drop_repeated_lines(table(spark, rows), 40, 5).collect()
    ) == sort_rows(rows)


def test_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(
        table(spark, edge_case_rows()), "n_lines", "n_dropped", "text_hash"
    )
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    expected = (
        (doc_id, text or "", (text or "").count("\n") + 1, 0, "extra")
        for doc_id, text in edge_case_rows()
    )
    assert sort_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped", "keep").collect()
    ) == sort_rows(expected)
    assert drop_repeated_lines(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql("deduplicated_lines", "documents", corpus_dir)
    assert_same_rows(queries.deduplicated_lines(spark, corpus_dir).toArrow(), expected)
