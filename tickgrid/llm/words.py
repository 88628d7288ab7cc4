"""Word splitting and memoization for batches of texts. Most words repeat, so each task caches results per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MAX_CACHE_BYTES = 32 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def remembering(
    function: ArrayFunction, most_bytes: int = MAX_CACHE_BYTES
) -> ArrayFunction:
    """Memoize an element-wise string ``function`` so that it receives only uncached values.

    Keys and results are cached in Arrow arrays. When the cache exceeds ``most_bytes``, the newer half
    is evicted, because frequent words tend to appear early.
    """
    cached_keys, cached_results = pa.array([], pa.large_string()), []

    def memoized(values: pa.Array) -> pa.Array:
        nonlocal cached_keys, cached_results
        encoded = pa.concat_arrays(
            [cached_keys, values.cast(cached_keys.type)]
        ).dictionary_encode()
        all_results = pa.concat_arrays(
            [*cached_results, function(encoded.dictionary[len(cached_keys) :])]
        )
        batch_results, cached_keys = (
            all_results.take(encoded.indices[len(cached_keys) :]),
            encoded.dictionary,
        )
        while (
            len(cached_keys)
            and cached_keys.nbytes + all_results[: len(cached_keys)].nbytes > most_bytes
        ):
            cached_keys = cached_keys[: len(cached_keys) // 2]
        cached_results = [all_results[: len(cached_keys)]]
        return batch_results

    return memoized


def map_words(texts: pa.Array, function: ArrayFunction) -> pa.ListArray:
    """Apply the element-wise ``function`` to the words of each text and return one list of results per text.

    Words include all leading whitespace, so they concatenate to the original text and no token spans two words.
    """
    texts = texts.cast(pa.large_string())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    separator_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separator_offsets] = ~_IS_WHITESPACE_SUFFIX[
        data.take(separator_offsets - 2, mode="clip"),
        data.take(separator_offsets - 1, mode="clip"),
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), function(words)
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character (the highest is U+3000)."""
    is_suffix = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = char.encode()
        is_suffix[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return is_suffix


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()
