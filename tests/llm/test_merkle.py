import random
import re
from hashlib import sha256
from itertools import zip_longest

from pyspark.sql.functions import col

from tests.llm.samples import (
    edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
    sort_rows,
    with_conflicting_columns,
)
from tickgrid.llm.merkle import (
    first_edited_line,
    likeness,
    locate_edits,
    build_merkle_tree,
    with_merkle_trees,
)


def root(text):
    def digest(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()[:32]

    sections = [[]]
    for line in text.split("\n"):
        sentences = re.findall("[^.!?。！？]{0,128}[.!?。！？]* ?", line)[:-1] or [""]
        assert "".join(sentences) == line
        paragraph_digest = digest(
            "paragraph",
            ",".join(
                f"{digest('sentence', sentence)}{len(sentence)}"
                for sentence in sentences
            ),
        )
        sections[-1].append(paragraph_digest)
        if not line or paragraph_digest[0] in "01":
            sections.append([])
    return digest(
        "root",
        ",".join(
            digest("section", ",".join(section)) for section in sections if section
        ),
    )


def compare_tree_pairs(spark, pairs, compare_fn):
    texts_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, old string, new string",
    )
    trees_df = texts_df.select(
        "n", *(build_merkle_tree(col(name)).alias(name) for name in ("old", "new"))
    )
    return [
        value
        for _, value in sorted(
            trees_df.select("n", compare_fn(trees_df.old, trees_df.new)).collect()
        )
    ]


def test_root_hashes_match_reference_for_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(["a\nb", "b\na", "a\nb\n", "a. b", "a. \nb", "x\n" * 100_000], 90),
    ]
    hashed_df = with_merkle_trees(
        with_conflicting_columns(table(spark, rows), "tree", "fingerprint")
    ).select("doc_id", "fingerprint", "key")
    assert not re.search("Python|Exchange", get_physical_plan(hashed_df))
    actual = hashed_df.collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, root(text or ""), "extra") for doc_id, text in rows
    )
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert with_merkle_trees(table(spark, [])).collect() == []


def test_similarity_is_fraction_of_shared_text(spark):
    expected_by_pair = {
        ("", ""): 1,
        ("One. Two.", "One. Two."): 1,
        ("One. Two.", "One. Six."): 10 / 19,
        ("One.\nTwo.", "Two.\nOne."): 16 / 17,
        ("a" * 128 + "b" * 72, "a" * 128 + "c" * 72): 256 / 401,
        ("One.", "Two."): 0,
        ("", "\n"): 0,
    }
    assert compare_tree_pairs(spark, expected_by_pair, likeness) == list(
        expected_by_pair.values()
    )


def test_first_edited_line_matches_brute_force(spark):
    rng, pairs = random.Random(2), []
    for seed in range(200):
        old_lines = [
            rng.choice([line] * 5 + [""])
            for line in generate_text(seed, 60, 3).split("\n")
        ]
        edit_index = rng.randint(0, len(old_lines))
        pairs.append(
            (
                old_lines,
                old_lines[:edit_index]
                + rng.choice([[], [""], ["new"]])
                + old_lines[edit_index + rng.choice([0, 1, 99]) :]
                or [""],
            )
        )
    expected = [
        next((n for n, (a, b) in enumerate(zip_longest(*pair)) if a != b), None)
        for pair in pairs
    ]
    assert (
        compare_tree_pairs(
            spark, [map("\n".join, pair) for pair in pairs], first_edited_line
        )
        == expected
    )


def test_locates_edits_and_insertion_preserves_other_section_digests(spark):
    lines = generate_text(1, 2400).split("\n")
    edited_lines = [*lines[:20], "Inserted.", *lines[20:150], "Replaced.", *lines[151:]]
    old_df = with_merkle_trees(
        table(spark, [(1, "\n".join(lines)), (2, "Same."), (3, "Gone."), (4, "A.\nB.")])
    )
    new_df = with_merkle_trees(
        table(
            spark,
            [(1, "\n".join(edited_lines)), (2, "Same."), (None, None), (4, "B.\nA.")],
        )
    )
    expected = [
        (1, "added", 20),
        (1, "added", 151),
        (1, "removed", 150),
        (3, "removed", 0),
        (None, "added", 0),
    ]
    assert sort_rows(locate_edits(old_df, new_df).collect()) == sort_rows(expected)
    old_digests, new_digests = (
        set(df.filter("doc_id = 1").select("tree.sections.digest").first()[0])
        for df in (old_df, new_df)
    )
    assert len(old_digests - new_digests) <= 4 < len(old_digests) / 4
