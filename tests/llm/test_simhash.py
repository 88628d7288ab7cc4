import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    edge_case_rows,
    get_physical_plan,
    generate_text,
    settings,
    table,
    sort_rows,
    with_conflicting_columns,
)
from tickgrid.llm import queries
from tickgrid.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickgrid.llm.tables import Corpus


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(values, edges):
    """Map each value to the smallest value in its connected component, using union-find."""
    parent = {value: value for value in values}

    def find_root(value):
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {value: find_root(value) for value in values}


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    components = reference_components(values, find_close_pairs(values, 4))
    members = {}
    for doc_id, value in fingerprints:
        members.setdefault(components[value], set()).add(doc_id)
    return [
        (doc_id, value, min(members[components[value]] - {None}, default=None))
        for doc_id, value in fingerprints
    ]


def collect_edges(spark, values, max_distance, tile_size):
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    edges_df = find_near_duplicate_edges(
        table(spark, zip(signed), "fingerprint bigint"), max_distance, tile_size
    )
    return [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize(
    ("max_distance", "tile_size"),
    [(0, 100), (1, 100), (3, 2), (4, 100), (4, 2), (7, 12)],
)
def test_connected_components_match_brute_force(spark, max_distance, tile_size):
    rng = random.Random(max_distance)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(300):
        value = rng.getrandbits(64)
        values |= {
            value,
            flip_random_bits(rng, value, max_distance),
            flip_random_bits(rng, value, max_distance + 1),
        }
    values |= {rng.getrandbits(18) << 30 | rng.getrandbits(1) for _ in range(60)}
    edges = collect_edges(spark, values, max_distance, tile_size)
    assert reference_components(values, edges) == reference_components(
        values, find_close_pairs(values, max_distance)
    )


def test_finds_pairs_for_every_distribution_of_differing_bits_across_segments(spark):
    rng = random.Random(2)
    segments = (range(21), range(21, 42), range(42, 64))
    pairs = set()
    for counts in product(range(5), repeat=len(segments)):
        for _ in range(20 if 0 < sum(counts) <= 4 else 0):
            value = rng.getrandbits(64)
            mask = sum(
                1 << bit
                for bits, count in zip(segments, counts)
                for bit in rng.sample(bits, count)
            )
            pairs.add(frozenset((value, value ^ mask)))
    assert (
        set(map(frozenset, collect_edges(spark, set().union(*pairs), 4, 100))) == pairs
    )


def test_dense_near_duplicate_cluster_produces_few_edges(spark):
    rng = random.Random(1)
    values = {
        flip_random_bits(rng, 0x0123456789ABCDEF, rng.randint(0, 4))
        for _ in range(4000)
    }
    edges = collect_edges(spark, values, 4, 256)
    pairs = find_close_pairs(values, 4)
    assert reference_components(values, edges) == reference_components(values, pairs)
    assert len(edges) < 6 * len(values) < len(pairs) / 20


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        table(spark, edge_case_rows()), "fingerprint", "component_id"
    )
    actual = (
        (doc_id, value % 2**64, component)
        for doc_id, value, component in find_near_duplicate_groups(docs).collect()
    )
    assert sort_rows(actual) == sort_rows(reference_duplicate_groups(edge_case_rows()))
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    original = generate_text(1, 2000)
    other = generate_text(2, 100)
    third = generate_text(3, 100)
    rows = [
        (5, original),
        (3, original + " More."),
        (None, original),
        (None, other),
        (None, other),
    ]
    rows += [(None, f"{other} "), (3, third), (3, third), (8, None), (9, " ")]
    docs = with_conflicting_columns(table(spark, rows), "fingerprint", "head")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(deduped_df).count("Exchange") == 2
    expected = [(3, original + " More."), (None, other), (3, third), (8, None)]
    assert sort_rows(
        (row.doc_id, row.text and row.text.strip()) for row in deduped_df.collect()
    ) == sort_rows(expected)


def test_query_matches_brute_force(spark, corpus_dir):
    rows = Corpus(spark, corpus_dir).documents.select("doc_id", "text").collect()
    expected = (
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_duplicate_groups(rows)
    )
    assert sort_rows(queries.near_duplicates(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
