"""BPE token counting with a heap and a doubly linked list, without any token id lookups."""

from collections.abc import Callable, Iterable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tickgrid.llm.texts import map_arrow_chunks, sanitized_text
from tickgrid.llm.vocabulary import SPECIAL_TOKEN_MARKER, Vocabulary
from tickgrid.llm.words import map_words, remembering


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the UTF-8 byte length (``n_bytes``) and token count (``n_tokens``) of ``text`` to ``docs``.

    Counts match the ``tokenizers`` library with no tokens added and no truncation. A special token
    that appears literally in a text counts as one token. Both columns are 0 for null or empty text.
    Rows are processed independently, with no length limit and no shuffle. Existing columns with
    either name are overwritten; all others pass through.
    """
    n_tokens = map_arrow_chunks(
        sanitized_text(), partial(_make_token_counter, vocabulary), "bigint"
    )
    return docs.withColumns(
        {"n_bytes": octet_length(sanitized_text()).cast("bigint"), "n_tokens": n_tokens}
    )


def count_merges(symbols: Iterable[str], vocabulary: Vocabulary) -> int:
    """Count BPE merges, always merging the leftmost lowest-ranked pair first. Runs in O(n log n) for n symbols.

    ``pair_ranks`` holds the current rank of the pair starting at each node and is used to skip stale heap entries.
    """
    get_rank = vocabulary.ranks.get
    merged_tokens = vocabulary.merged
    nodes = ["", *symbols, ""]
    prev_node = list(range(-1, len(nodes) - 1))
    next_node = list(range(1, len(nodes) + 1))
    pair_ranks = list(map(get_rank, pairwise(nodes)))
    heap = [(rank, node) for node, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)

    n_merges = 0
    while heap:
        rank, node = heappop(heap)
        if pair_ranks[node] != rank:
            continue
        n_merges += 1
        removed_node = next_node[node]
        left = prev_node[node]
        right = next_node[removed_node]
        nodes[node] = token = merged_tokens[rank]
        next_node[node], prev_node[right], pair_ranks[removed_node] = right, node, None

        pair_ranks[left] = rank = get_rank((nodes[left], token))
        if rank is not None:
            heappush(heap, (rank, left))
        pair_ranks[node] = rank = get_rank((token, nodes[right]))
        if rank is not None:
            heappush(heap, (rank, node))
    return n_merges


def _make_token_counter(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def count_piece_tokens(piece: str) -> int:
        return (
            1
            if piece[0] == SPECIAL_TOKEN_MARKER
            else len(piece) - count_merges(vocabulary.symbols(piece), vocabulary)
        )

    @remembering
    def count_tokens_per_piece(pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(count_piece_tokens, pieces.to_numpy(zero_copy_only=False)), pa.int64()
        )

    @remembering
    def count_tokens_per_word(words: pa.Array) -> pa.Array:
        pieces = vocabulary.split(words)
        return _sum_lists(
            pa.ListArray.from_arrays(
                pieces.offsets, count_tokens_per_piece(pieces.values)
            )
        )

    return lambda texts: _sum_lists(map_words(texts, count_tokens_per_word))


def _sum_lists(lists: pa.ListArray) -> pa.Array:
    prefix_sums = np.concatenate([[0], np.cumsum(lists.values.to_numpy())])
    return pa.array(np.diff(prefix_sums[lists.offsets.to_numpy()]))
