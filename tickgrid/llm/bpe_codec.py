"""Streaming BPE encoding with bounded lookahead, and incremental decoding.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a merge list
requires only finite lookahead.
"""

import codecs
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, floor, length, lit

from tickgrid.llm.texts import map_arrow_chunks, sanitized_text
from tickgrid.llm.vocabulary import (
    SPECIAL_TOKEN_MARKER,
    TOKEN_ID_DTYPE,
    Vocabulary,
    token_bytes,
)
from tickgrid.llm.words import map_words, remembering

IDS_PER_CHUNK = 4096


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding the columns ``ids`` (packed little-endian uint32 token IDs) and ``n_tokens``.

    IDs match the ``tokenizers`` library with no added tokens, truncation or padding. A special
    token that appears literally in the text maps to its own ID. Null or empty text yields no IDs.
    Rows are encoded independently, with no length limit and no shuffle. Other columns pass through
    unless an output column of the same name overwrites them.
    """
    encoded_df = docs_df.withColumn(
        "ids",
        map_arrow_chunks(
            sanitized_text(), partial(_make_encoder, vocabulary), "binary"
        ),
    )
    return encoded_df.withColumn(
        "n_tokens", floor(length("ids") / TOKEN_ID_DTYPE.itemsize)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into the text column ``decoded``, keeping special tokens.

    Null decodes to an empty string, unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce("ids", lit(b""))
    return encoded_df.withColumn(
        "decoded", map_arrow_chunks(ids, partial(_make_decoder, vocabulary), "string")
    )


def compute_required_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    Changes caused by new input only propagate backwards from the end: one merge consumes the last
    unaffected token, a later merge the one before it, and so on. ``max_distance`` tracks how far from
    the end a change can have propagated when a given token is the leftmost one affected. This requires
    every token to be created before it is used in a merge.
    """
    max_distance: dict[str, int] = {}
    for left, right in merges:
        if left + right in max_distance:
            raise ValueError(
                f"the merge list makes {left + right!r} twice, or after using it"
            )
        max_distance[left + right] = max_distance[left] = max(
            max_distance.get(left, 0), len(left) + max_distance.setdefault(right, 0)
        )
    return max(max_distance.values(), default=1)


class StreamingBpeEncoder:
    """Tokenizes a symbol stream of any length using a sliding window of ``capacity`` symbols."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._merged = vocabulary.merged
        self.lookahead = compute_required_lookahead(self._ranks)
        self.capacity = 2 * self.lookahead + max(
            map(len, self._merged.values()), default=1
        )

    def tokens(self, symbols: Iterator[str]) -> Iterator[str]:
        """Yield tokens once they are stable, and flush the remainder at the end of the stream."""
        window = list(islice(symbols, self.capacity))
        while len(window) == self.capacity:
            n_consumed = 0
            for token in self._merge(window):
                if n_consumed + len(token) + self.lookahead > self.capacity:
                    break
                n_consumed += len(token)
                yield token
            window = [*window[n_consumed:], *islice(symbols, n_consumed)]
        yield from self._merge(window)

    def _merge(self, window: list[str]) -> list[str]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks)
        tokens = ["", *window, ""]
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while (min_rank := min(ranks)) != no_merge_rank:
            idx = ranks.index(min_rank)
            tokens[idx] = token = self._merged[min_rank]
            del tokens[idx + 1], ranks[idx]
            ranks[idx - 1] = get_rank((tokens[idx - 1], token), no_merge_rank)
            ranks[idx] = get_rank((token, tokens[idx + 1]), no_merge_rank)
        return tokens[1:-1]


class StreamingTextDecoder:
    """Decodes token IDs incrementally, tracking any incomplete UTF-8 sequence and whether a token has been seen.

    If the tokenizer file defines no decoder, tokens are emitted verbatim, separated by spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        decoder_type = (vocabulary.settings["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder {decoder_type}")
        self._separator, to_bytes = (
            (b"", token_bytes) if decoder_type else (b" ", str.encode)
        )
        self._unknown = max(vocabulary.ids.values()) + 1
        bytes_by_id = {
            token_id: self._separator + to_bytes(token)
            for token, token_id in vocabulary.ids.items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)]
        )
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: np.ndarray) -> str:
        """Decode ``ids`` and return the complete characters, buffering any trailing partial character."""
        raw_bytes = (
            self._spellings.take(np.minimum(ids, self._unknown))
            .buffers()[2]
            .to_pybytes()
        )
        if raw_bytes and not self._begun:
            raw_bytes, self._begun = raw_bytes.removeprefix(self._separator), True
        return self._characters.decode(raw_bytes)

    def finish(self) -> str:
        """Flush the decoder and reset it for the next text. Return U+FFFD if a character is incomplete."""
        self._begun = False
        return self._characters.decode(b"", final=True)


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    encoder = StreamingBpeEncoder(vocabulary)
    packed_ids = {
        token: token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
        for token, token_id in vocabulary.ids.items()
    }

    def encode_piece(piece: str) -> bytes:
        if piece[0] == SPECIAL_TOKEN_MARKER:
            return packed_ids[piece[1:]]
        return b"".join(
            [packed_ids[token] for token in encoder.tokens(vocabulary.symbols(piece))]
        )

    @remembering
    def encode_pieces(pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(encode_piece, pieces.to_numpy(zero_copy_only=False)), pa.binary()
        )

    @remembering
    def encode_words(words: pa.Array) -> pa.Array:
        pieces = vocabulary.split(words)
        return pc.binary_join(
            pa.ListArray.from_arrays(pieces.offsets, encode_pieces(pieces.values)), b""
        )

    return lambda texts: pc.binary_join(map_words(texts, encode_words), b"")


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    decoder = StreamingTextDecoder(vocabulary)

    def decode_ids(packed_ids: bytes) -> str:
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        parts = [
            decoder.feed(ids[start : start + IDS_PER_CHUNK])
            for start in range(0, len(ids), IDS_PER_CHUNK)
        ]
        return "".join(parts) + decoder.finish()

    return lambda batch: pa.array(map(decode_ids, batch.to_pylist()), pa.string())
