"""Byte-level BPE vocabularies in the file format of the ``tokenizers`` library."""

import json
import os
import re
import unicodedata
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain, count
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Token ids are packed into bytes with this dtype, so Spark can shuffle and hash them without unpacking.
TOKEN_ID_DTYPE = np.dtype("<u4")
# The byte alphabet never maps a byte to a space, so no regular piece starts with one.
SPECIAL_TOKEN_MARKER = " "
# The split regex of the byte-level pre-tokenizer.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches short words made up of the Latin blocks and the basic Cyrillic letters.
_COMMON_WORD_PATTERN = r"^[\x{0}-\x{24f}\x{400}-\x{45f}]{1,64}$"


class Vocabulary:
    """The tokens and merges of a tokenizer file. Only the raw JSON is serialized to tasks, which parse it lazily."""

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> Self:
        """Load ``file`` relative to ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        vocabulary = cls(
            Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file).read_text(
                encoding="utf-8"
            )
        )
        if not vocabulary._is_supported():
            raise ValueError(
                f"{file} is not a plain byte-level BPE tokenizer whose tokens stay within words"
            )
        return vocabulary

    def _is_supported(self) -> bool:
        model = self.settings["model"]
        steps = self._steps("pre_tokenizer") or [{}]
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        return (
            model.get("type") == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and steps[-1].get("type") == "ByteLevel"
            and not steps[-1]["add_prefix_space"]
            and (
                steps[-1]["use_regex"]
                or any(step.get("behavior") == "Removed" for step in steps)
            )
            and not any(
                any(map(token.get, unsupported_options))
                for token in self.settings["added_tokens"]
            )
            and not re.search(r"\s", "".join(self.special_ids))
        )

    @cached_property
    def settings(self) -> dict[str, Any]:
        """The parsed tokenizer JSON."""
        return json.loads(self.definition)

    @cached_property
    def special_ids(self) -> dict[str, int]:
        """Ids of the special tokens, which are matched verbatim before normalization and pre-tokenization."""
        return {
            token["content"]: token["id"] for token in self.settings["added_tokens"]
        }

    @cached_property
    def ids(self) -> dict[str, int]:
        """Mapping from token to id, including special tokens."""
        return self.settings["model"]["vocab"] | self.special_ids

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        """Mapping from token pair to merge rank, in merge list order."""
        merges = self.settings["model"]["merges"]
        return {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(merges)
        }

    @cached_property
    def merged(self) -> dict[int, str]:
        """Mapping from merge rank to the resulting token."""
        return {rank: left + right for (left, right), rank in self.ranks.items()}

    @cached_property
    def _word_end(self) -> str:
        return self.settings["model"].get("end_of_word_suffix") or ""

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(self.special_ids, key=len, reverse=True))) or '(?!)'})"
        )

    @cached_property
    def _library_steps(self) -> tuple[Callable, Callable]:
        empty_model_config = {
            **self.settings,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_config))
        return (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        ), tokenizer.pre_tokenizer.pre_tokenize_str

    @cached_property
    def _common_pieces(self) -> Callable[[str], list[str]]:
        """Fast path of :meth:`pieces` for common words. The standard steps run much faster outside the library."""
        normalizers, (*splits, byte_level) = self._steps("normalizer"), self._steps(
            "pre_tokenizer"
        )
        if byte_level["use_regex"] and not splits:
            pattern = BYTE_LEVEL_SPLIT_PATTERN
        elif (
            not byte_level["use_regex"] and len(splits) == 1 and splits[0].get("invert")
        ):
            pattern = splits[0]["pattern"].get("Regex")
        else:
            pattern = None
        python_normalizers = [_get_python_normalizer(step) for step in normalizers]
        if pattern is None or None in python_normalizers:
            return self.pieces
        find_pieces = regex.compile(pattern).findall

        def pre_tokenize(word: str) -> list[str]:
            for normalize in python_normalizers:
                word = normalize(word)
            return [
                charmap_decode(piece.encode(), "strict", _BYTE_ALPHABET)[0]
                for piece in find_pieces(word)
            ]

        return pre_tokenize

    def _steps(self, stage: str) -> list[dict[str, Any]]:
        step = self.settings[stage]
        return (
            step.get("normalizers", step.get("pretokenizers", [step])) if step else []
        )

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` with the library. Merges never cross the resulting pieces.

        Special tokens are prefixed with ``SPECIAL_TOKEN_MARKER``. In all other pieces, each character encodes one byte.
        """
        normalize, pre_tokenize = self._library_steps
        pieces = []
        for index, part in enumerate(self._special_pattern.split(text)):
            pieces += (
                [SPECIAL_TOKEN_MARKER + part]
                if index % 2
                else [piece for piece, _ in pre_tokenize(normalize(part))]
            )
        return pieces

    def split(self, words: pa.Array) -> pa.ListArray:
        """Split each word into its :meth:`pieces`."""
        return pa.array(
            self.map_common(words, self._common_pieces, self.pieces),
            pa.list_(pa.large_string()),
        )

    def map_common(
        self,
        words: pa.Array,
        fast_path: Callable[[str], Any],
        fallback: Callable[[str], Any],
    ) -> list:
        """Apply ``fast_path`` to common words and ``fallback`` to all others.

        A common word is short, contains no special token, and uses only characters on which all Unicode tables agree.
        """
        is_common = pc.match_substring_regex(words, _COMMON_WORD_PATTERN)
        for token in self.special_ids:
            is_common = pc.and_not(is_common, pc.match_substring(words, token))
        pairs = zip(
            words.to_numpy(zero_copy_only=False),
            is_common.to_numpy(zero_copy_only=False).tolist(),
        )
        return [fast_path(word) if common else fallback(word) for word, common in pairs]

    def symbols(self, piece: str) -> Iterator[str]:
        """Return the initial BPE symbols of a piece, before any merges."""
        return chain(piece[:-1], (piece[-1] + self._word_end,))


def token_bytes(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes."""
    if all(char in _CHAR_TO_BYTE for char in token):
        return bytes(map(_CHAR_TO_BYTE.get, token))
    return token.encode()


def _get_python_normalizer(step: dict[str, Any]) -> Callable[[str], str] | None:
    if step["type"] == "Replace" and "Regex" in step["pattern"]:
        return partial(
            regex.compile(step["pattern"]["Regex"]).sub,
            step["content"].replace("\\", r"\\"),
        )
    return {"NFC": partial(unicodedata.normalize, "NFC"), "Lowercase": str.lower}.get(
        step["type"]
    )


def _build_byte_alphabet() -> str:
    """Map each byte to a character: visible Latin-1 characters to themselves, the rest to code points from 256 up."""
    substitutes = map(chr, count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


_BYTE_ALPHABET = _build_byte_alphabet()
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_ALPHABET)}
