"""Merkle trees over sections and paragraphs: compare roots to test equality and subtrees to locate edits.

Each line is a paragraph, and its sentences are the leaves. Sections use content-defined chunking:
one ends at a blank line or at about every eighth paragraph, chosen by that paragraph's digest, so
an insertion does not shift later boundaries. Everything runs in the JVM, in time linear in the text length.

A tree is a struct of ``root`` and ``sections``; a section has ``digest`` and ``paragraphs``; a
paragraph has ``digest``, its 0-based ``line`` and ``leaves``; a leaf is a digest followed by a length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    equal_null,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tickgrid.llm.texts import evaluate_once, sanitized_text

# SHA-256 is truncated to 128 bits.
DIGEST_HEX_LENGTH = 32
# Matches a sentence with its closing punctuation and a space, or 128 characters of a longer one. An empty line is one empty leaf.
LEAF_PATTERN = r"(?:\A|(?!\z))[^.!?。！？]{0,128}+[.!?。！？]*+ ?"
# A paragraph ends its section if its digest starts with one of these hex digits (2 in 16).
_SECTION_BOUNDARY_DIGITS = ("0", "1")


def with_merkle_trees(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each document's ``text`` and its root hash as ``fingerprint``.

    Fingerprints match only for identical texts, including whitespace and case. Null text is treated
    as empty, giving one empty paragraph. Rows are hashed independently, with no length limit and no
    shuffle. Other columns pass through unless an output column overwrites them.
    """
    return docs.withColumn("tree", build_merkle_tree(sanitized_text())).withColumn(
        "fingerprint", col("tree.root")
    )


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text column."""

    def build_root(sections: Column) -> Column:
        return struct(
            _parent_digest("root", sections.digest).alias("root"),
            sections.alias("sections"),
        )

    return evaluate_once(
        evaluate_once(
            transform(split(text, "\n"), _build_paragraph_node), _build_sections
        ),
        build_root,
    )


def likeness(one: Column, other: Column) -> Column:
    """Return the similarity of two trees: 1 for equal roots, else a length-weighted Dice score of distinct leaves, below 1."""
    left_leaves = _flatten_leaves(one)
    right_leaves = _flatten_leaves(other)
    total_chars = _characters(array_distinct(left_leaves)) + _characters(
        array_distinct(right_leaves)
    )
    return when(one.root == other.root, 1.0).otherwise(
        2 * _characters(array_intersect(left_leaves, right_leaves)) / (total_chars + 1)
    )


def first_edited_line(old: Column, new: Column) -> Column:
    """Return the first 0-based line where two trees differ, or null. Only the first differing section is inspected."""

    def find_edit_in_section(section_index: Column) -> Column:
        old_paragraphs, new_paragraphs = (
            get(tree.sections, section_index).paragraphs for tree in (old, new)
        )
        common_prefix_length = coalesce(
            _first_mismatch_index(old_paragraphs.digest, new_paragraphs.digest), lit(0)
        )
        return coalesce(old_paragraphs, new_paragraphs)[0].line + common_prefix_length

    return when(
        old.root != new.root,
        evaluate_once(
            _first_mismatch_index(old.sections.digest, new.sections.digest),
            find_edit_in_section,
        ),
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the trees of two corpus versions, returning ``doc_id``, ``change`` and ``line`` for each edited paragraph.

    A paragraph is "removed" if it is only in the old version of its document and "added" if it is only
    in the new one, so moves are not reported. Matching roots and sections are pruned. If a document
    is missing from one version or has a null id, all its paragraphs are reported.
    """
    versions = [
        trees.select("doc_id", col("tree.root").alias("digest"), "tree.sections")
        for trees in (old, new)
    ]
    for child_column in ("sections", "paragraphs"):
        versions = [
            nodes.select("doc_id", inline(child_column))
            for nodes in _find_unmatched_nodes(*versions)
        ]
    removed, added = _find_unmatched_nodes(*versions)
    edits = removed.withColumn("change", lit("removed")).union(
        added.withColumn("change", lit("added"))
    )
    return edits.select("doc_id", "change", "line")


def _find_unmatched_nodes(
    old: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return old.join(new, ["doc_id", "digest"], "left_anti"), new.join(
        old, ["doc_id", "digest"], "left_anti"
    )


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its level, so that leaf text cannot collide with an internal node."""
    return substring(sha2(concat(lit(f"{level}:"), content), 256), 1, DIGEST_HEX_LENGTH)


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, array_join(children, ","))


def _build_paragraph_node(line: Column, number: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return concat(_digest("sentence", sentence), length(sentence).cast("string"))

    def build_node(leaves: Column) -> Column:
        return struct(
            _parent_digest("paragraph", leaves).alias("digest"),
            number.alias("line"),
            leaves.alias("leaves"),
        )

    return evaluate_once(
        transform(regexp_extract_all(line, lit(LEAF_PATTERN), 0), build_leaf),
        build_node,
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_content_boundary = substring(paragraph.digest, 1, 1).isin(
            *_SECTION_BOUNDARY_DIGITS
        ) | (_size(paragraph.leaves[0]) == 0)
        return is_content_boundary | (paragraph.line == size(paragraphs) - 1)

    def build_node(children: Column) -> Column:
        return struct(
            _parent_digest("section", children.digest).alias("digest"),
            children.alias("paragraphs"),
        )

    def split_at_boundaries(end_lines: Column) -> Column:
        def build_section(end_line: Column, index: Column) -> Column:
            line_numbers = sequence(
                coalesce(get(end_lines, index - 1) + 1, lit(0)), end_line
            )
            return evaluate_once(
                transform(line_numbers, lambda line: paragraphs[line]), build_node
            )

        return transform(end_lines, build_section)

    return evaluate_once(F.filter(paragraphs, is_section_end).line, split_at_boundaries)


def _flatten_leaves(tree: Column) -> Column:
    return flatten(flatten(tree.sections.paragraphs).leaves)


def _size(leaf: Column) -> Column:
    return substr(leaf, lit(DIGEST_HEX_LENGTH + 1)).cast("bigint")


def _characters(leaves: Column) -> Column:
    return aggregate(leaves, lit(0).cast("bigint"), lambda acc, leaf: acc + _size(leaf))


def _first_mismatch_index(left: Column, right: Column) -> Column:
    return (array_position(zip_with(left, right, equal_null), False) - 1).cast("int")
