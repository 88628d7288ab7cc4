import re
from collections import Counter

import numpy as np

from tests.llm.samples import (
    edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
    sort_rows,
    with_conflicting_columns,
)
from tickgrid.llm import queries
from tickgrid.llm.quality_rules import (
    WORD_STATISTICS,
    QualityPolicy,
    assess_quality,
    clean_and_filter_documents,
)
from tickgrid.llm.tables import Corpus

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_word_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    stats = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *stats, n_repeated, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def test_each_rule_removes_matching_lines(spark):
    # Synthetic page: each line maps to the rule expected to remove it, or None if it is kept.
    lines = {
        "Home | News | Contact": "navigation",
        "Start > Shop > Shoes.": "navigation",
        "  Read more...": "navigation",
        "A plain sentence stays.": None,
        "": None,
        " \t": None,
        'She said: "so does a quoted one!"': None,
        "It costs $5 & up. Call 555-0100": None,
        "これは文です。": None,
        "Yes!!": None,
        "© 2020 Nobody. All Rights Reserved.": "boilerplate",
        "A long paragraph about a privacy policy "
        + "and what follows from it " * 6
        + "stays.": None,
        "a heap of keywords without any end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "Words### drowned$$$ in&&& symbols.": "punctuation",
    }
    row = assess_quality(table(spark, [(1, "\n".join(lines))])).first()
    assert list(map(tuple, row.removed_lines)) == [
        (n, rule) for n, rule in enumerate(lines.values()) if rule
    ]
    assert row.clean_text == "\n".join(line for line, rule in lines.items() if not rule)
    assert row.lost_share == sum(
        len(line) for line, rule in lines.items() if rule
    ) / sum(map(len, lines))


def test_thresholds_are_inclusive(spark):
    sentence = "a b c d e f g h i " + "j" * 41 + "."
    filler = " ".join(f"w{n}" for n in range(39))
    expected = {
        f"{sentence}\n{'x' * 40}": True,
        f"{sentence}\n{'x' * 41}": False,
        "a b c d e f g h i j.": True,
        "a b c d e f g h i.": False,
        f"a b c d e a b c d e {filler} end.": True,
        f"a b c d e a b c d e {filler}.": False,
    }
    assert (
        dict(
            assess_quality(table(spark, enumerate(expected)))
            .select("text", "kept")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (90, "x x x x x x"),
        (91, "same line\nsame line\n \n \nsame line \nsame line"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows),
        "n_words",
        "kept",
        "removed_lines",
        "clean_text",
        "lost_share",
    )
    assessed = assess_quality(docs).collect()
    actual = (
        (row.doc_id, *(row[name] for name in WORD_STATISTICS), row.base_failed)
        for row in assessed
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_word_statistics(text or "")) for doc_id, text in rows
    )
    assert {
        (row.clean_text, row.lost_share, row.kept) for row in assessed if not row.text
    } == {("", 0, False)}
    assert assess_quality(table(spark, [])).collect() == []


def test_filter_returns_cleaned_rows_and_accepts_custom_policy(spark):
    text = generate_text(1, 60)
    docs = with_conflicting_columns(
        table(spark, [(1, f"Menu\n{text}"), (2, "Menu"), (3, None)]),
        "kept",
        "clean_text",
    )
    clean_df = clean_and_filter_documents(docs)
    assert clean_df.columns == docs.columns
    assert (
        get_physical_plan(clean_df).count("ArrowEvalPython")
        == get_physical_plan(clean_df).count("all rights reserved")
        == 1
    )
    assert [(row.doc_id, row.text, row.kept) for row in clean_df.collect()] == [
        (1, text, "extra")
    ]
    assert clean_df.count() == 1 and clean_df.select("doc_id").collect() == [(1,)]
    assert (
        clean_and_filter_documents(docs, QualityPolicy(line_rules={})).first().text
        == f"Menu\n{text}"
    )


def test_query_matches_brute_force_and_labels(spark, corpus_dir):
    texts = dict(Corpus(spark, corpus_dir).documents.select("doc_id", "text").collect())
    labels = dict(
        spark.read.parquet(f"{corpus_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    verdicts = queries.quality_verdicts(spark, corpus_dir).collect()
    assert sort_rows(row[:7] for row in verdicts) == sort_rows(
        (n, *reference_word_statistics(text)) for n, text in texts.items()
    )
    assert (
        np.mean(
            [
                row.kept
                for row in verdicts
                if labels.get(row.doc_id) == 1 and not row.base_failed
            ]
        )
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in verdicts if labels.get(row.doc_id) == 0]) <= 0.05
    )
