"""SimHash near-duplicate detection, using deletion variants to find all fingerprint pairs within a Hamming distance.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment differs
in at most one bit. Masking that bit with a wildcard makes the segments equal, so an equi-join finds the pair.
For even k, the first segment needs no wildcard: if it differs, another segment differs in at most one bit.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from tickgrid.llm.texts import document_key, map_texts
from tickgrid.operators.components import connected_components
from tickgrid.operators.skew import salted_join
from tickgrid.runtime import materialize, materialize_with_cleanup

FINGERPRINT_BITS = 64
SEED = 42
SHINGLES_PER_CHUNK = 1 << 15
# Fingerprints that share a segment are hashed into tiles of about this size to bound the cost of each comparison.
TILE_SIZE = 1024
# Tiles up to this size are inlined in the index so that they can be verified in the join condition.
MAX_INLINE_TILE_SIZE = 8


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component
    is labeled with its smallest document id. Fingerprints are deduplicated before the search, so
    the number of exact duplicates does not affect its cost.

    Null texts and texts without words get fingerprint 0, which is matched like any other. Texts are
    never truncated. Duplicate rows produce duplicate results. Rows with a null id are still matched,
    but ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = materialize_with_cleanup(
        docs.sparkSession,
        partial(_find_group_representatives, fingerprints, max_distance),
    )
    component_ids = representatives.select(
        "fingerprint", col("head.doc_id").alias("component_id")
    )
    grouped = salted_join(
        fingerprints, component_ids, ["fingerprint"], row_id="document"
    )
    return grouped.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row, the one with the smallest id, per group from :func:`find_near_duplicate_groups`.

    Null ids sort last and ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """

    def find_keys_to_keep() -> DataFrame:
        representatives = _find_group_representatives(
            _compute_fingerprints(docs, shingle_words), max_distance
        )
        return representatives.filter(col("document") == col("head")).select("document")

    keyed_rows = docs.select(document_key(), struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return keyed_rows.join(
        materialize_with_cleanup(docs.sparkSession, find_keys_to_keep),
        "document",
        "left_semi",
    ).select("row.*")


def simhash(text: str, shingle_words: int = 4) -> int:
    """Compute the SimHash of ``text`` as a signed integer: the strict bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(hashes, SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values, with the connectivity of all matching pairs.

    Candidates are pairs of tiles, and each emits a spanning forest instead of all its matching pairs.
    A large cluster of near-duplicates is therefore spread over many tasks and produces few edges.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    tiles = materialize(_build_tiles(fingerprints, max_distance // 2 + 1, tile_size))
    pairs = materialize(_find_candidate_tile_pairs(tiles, max_distance))
    for side in ("left", "right"):
        members = tiles.select(
            col("tile").alias(f"{side}_tile"), col("members").alias(side)
        )
        pairs = pairs.join(members, f"{side}_tile")
    single_tiles = tiles.filter(size("members") > 1).select(
        col("members").alias("left")
    )
    candidates = pairs.select("left", "right").unionByName(
        single_tiles, allowMissingColumns=True
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_texts(partial(simhash, shingle_words=shingle_words), "bigint")
    return materialize(docs.select(document_key(), fingerprint.alias("fingerprint")))


def _find_group_representatives(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its first ``document`` and its component's first one as ``head``."""
    first_document = min_by(
        "document", struct(col("document.doc_id").isNull(), "document")
    )
    distinct = materialize(
        prints.groupBy("fingerprint").agg(first_document.alias("document"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    connected = materialize(distinct.join(components, "fingerprint"))
    representatives = connected.groupBy("component").agg(first_document.alias("head"))
    assignments = salted_join(
        connected, representatives, ["component"], row_id="fingerprint"
    ).select("fingerprint", "head")
    return distinct.join(assignments, "fingerprint", "left").withColumn(
        "head", coalesce("head", "document")
    )


def _build_tiles(fingerprints: DataFrame, n_segments: int, tile_size: int) -> DataFrame:
    """Bucket fingerprints by segment ``bits`` and split each bucket into ``parts`` tiles that list their ``members``."""
    fingerprint = col("fingerprint")
    segment_structs = []
    for low, high in pairwise(
        FINGERPRINT_BITS * index // n_segments for index in range(n_segments + 1)
    ):
        bits = shiftrightunsigned(
            shiftleft(fingerprint, FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        segment_structs.append(
            struct(
                lit(low).alias("low"),
                lit(high - low).alias("width"),
                bits.alias("bits"),
            )
        )
    segment_keys = ["low", "width", "bits"]
    segments = fingerprints.select(fingerprint, inline(array(*segment_structs)))

    n_parts = ceil(count("*") / tile_size).alias("parts")
    oversized_buckets = materialize(
        segments.groupBy(*segment_keys).agg(n_parts).filter(col("parts") > 1)
    )
    part = pmod(xxhash64(fingerprint), "parts").cast("int").alias("part")
    grouped = (
        segments.join(oversized_buckets, segment_keys, "left")
        .fillna({"parts": 1})
        .groupBy(*segment_keys, "parts", part)
    )
    tiles = grouped.agg(collect_list(fingerprint).alias("members"))
    return tiles.select(struct(*segment_keys, "part").alias("tile"), "parts", "members")


def _find_candidate_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return unique tile pairs whose segments differ in at most one bit, pruning those known to contain no match.

    A variant is joined only to variants whose masked bit has the opposite value. Equal segments would
    match at every wildcard position, so the tiles of an oversized bucket are paired directly instead.
    """
    tile = col("tile")
    wildcard_mask = expr("shiftleft(1L, wildcard)")
    indexed = tiles if max_distance % 2 else tiles.filter(tile.low > 0)
    variants = indexed.withColumn(
        "wildcard", explode(sequence(lit(0), tile.width - 1))
    ).select(
        (tile.low + col("wildcard")).alias("position"),
        tile.bits.bitwiseOR(wildcard_mask).alias("signature"),
        (tile.bits.bitwiseAND(wildcard_mask) == 0).alias("hides_zero"),
        tile,
        when(size("members") <= MAX_INLINE_TILE_SIZE, col("members")).alias("few"),
    )
    zero_variants = variants.filter("hides_zero").alias("zero")
    one_variants = variants.filter("not hides_zero").alias("one")

    def has_near_duplicate(member: Column) -> Column:
        return exists(
            "one.few", lambda other: bit_count(member.bitwiseXOR(other)) <= max_distance
        )

    join_conditions = [
        col(f"zero.{name}") == col(f"one.{name}") for name in ("signature", "position")
    ]
    matched = zero_variants.join(
        one_variants,
        [*join_conditions, coalesce(exists("zero.few", has_near_duplicate), lit(True))],
    )

    later_parts = explode(sequence(tile.part + 1, col("parts").cast("int") - 1)).alias(
        "later"
    )
    same_bucket_pairs = tiles.filter(tile.part + 1 < col("parts")).select(
        tile, later_parts
    )
    same_bucket_pairs = same_bucket_pairs.select(
        tile, tile.withField("part", col("later"))
    )
    return (
        matched.select("zero.tile", "one.tile")
        .union(same_bucket_pairs)
        .toDF("left_tile", "right_tile")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit spanning edges for a single tile; for a tile pair, emit only the edges that merge per-tile components."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            sides = [side.values.to_numpy() for side in (left, right) if side.is_valid]
            if (
                right.is_valid
                and not _within_hamming_distance(*sides, max_distance).any()
            ):
                continue
            members = np.concatenate(sides)
            roots = _find_component_roots(members, max_distance)
            needs_edge = members != roots
            if right.is_valid:
                needs_edge &= members == np.concatenate(
                    [_find_component_roots(side, max_distance) for side in sides]
                )
            edges.append(np.stack([members[needs_edge], roots[needs_edge]]))
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance


def _find_component_roots(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Map each fingerprint in ``members`` to the first member of its connected component."""
    adjacency = _within_hamming_distance(members, members, max_distance)
    roots = members.copy()
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root_index = unvisited.argmax()
        frontier = adjacency[root_index]
        while frontier.any():
            roots[frontier], unvisited[frontier] = members[root_index], False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return roots
