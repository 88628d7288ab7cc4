"""Two-stage language identification: predict the language family, then the language within that family.

Each stage is a vote of one-vs-one linear SVMs over hashed character n-grams. Second-stage
classifiers train on a single family, so their weights focus on separating closely related languages.
"""

import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickgrid.llm.texts import map_texts, sanitized_text

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 4
# Lengths, in words, of the excerpts added to the training data to improve accuracy on short texts.
EXCERPT_WORDS = (1, 2, 4, 12)
COST, EPOCHS = 2.0, 8
# Slope of the logistic function that maps a margin to a confidence: a margin of 1 gives 0.95.
CONFIDENCE_SCALE = 3.0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_LETTER = np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
# Many scripts write vowels or tones as combining marks. Beyond the first two Unicode planes, marks only select glyphs.
_IS_WORD_CHAR = _IS_LETTER.copy()
_IS_WORD_CHAR[
    [code for code in range(2 << 16) if unicodedata.category(chr(code))[0] == "M"]
] = True

Features = tuple[np.ndarray, np.ndarray]


def features(text: str) -> Features:
    """Return a sparse unit vector of hashed n-grams as indices and square-root frequencies.

    The vector is empty if the text has no letters. Text is NFC-normalized, so precomposed and
    combining accents give the same features.
    """
    code_points = np.frombuffer(
        f" {unicodedata.normalize('NFC', text).lower()} ".encode("utf-32-le"), np.uint32
    )
    if not _IS_LETTER[code_points].any():
        return np.empty(0, np.int32), np.empty(0, np.float32)
    in_word = _IS_WORD_CHAR[code_points]
    chars = np.where(in_word, code_points, np.uint32(ord(" ")))[
        in_word | np.concatenate([[True], in_word[:-1]])
    ]

    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    ngram_hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] + chars[offset:]) * _HASH_MULTIPLIER
        counts += np.bincount(
            ngram_hashes >> (32 - FEATURE_BITS), minlength=len(counts)
        )
    indices = np.flatnonzero(counts > 0)
    return indices.astype(np.int32), np.sqrt(counts[indices] / counts.sum()).astype(
        np.float32
    )


def fit_linear_svm(
    positive: Sequence[Features], negative: Sequence[Features]
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    examples = [(1, *example) for example in positive] + [
        (-1, *example) for example in negative
    ]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5 / COST
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for index in rng.permutation(len(examples)):
            sign, indices, values = examples[index]
            gradient = (
                sign * float(weights[indices] @ values) - 1 + ridge * duals[index]
            )
            if step := max(-gradient / (1 + ridge), -duals[index]):
                duals[index] += step
                weights[indices] += sign * step * values
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one binary SVM per pair of ``classes``, each stored as a column of ``weights``."""

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, Sequence[Features]]) -> Self:
        """Train on examples grouped by class label."""
        classes = sorted(examples)
        pair_weights = [
            fit_linear_svm(examples[first], examples[second])
            for first, second in combinations(classes, 2)
        ]
        return cls(
            classes,
            np.array(pair_weights, np.float32).reshape(-1, 1 << FEATURE_BITS).T.copy(),
        )

    def decide(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its minimum margin, which also breaks ties."""
        margins: dict[str, list[float]] = {label: [] for label in self.classes}
        for (first, second), margin in zip(
            combinations(self.classes, 2), values @ self.weights[indices]
        ):
            margins[first].append(float(margin))
            margins[second].append(-float(margin))
        min_margins = {
            label: min(class_margins, default=np.inf)
            for label, class_margins in margins.items()
        }
        best_label = max(
            self.classes,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min_margins[label],
            ),
        )
        return (
            best_label,
            float(1 + np.tanh(CONFIDENCE_SCALE * min_margins[best_label] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family. Model size depends only on the label set."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and the product of the two stages' confidences."""
        indices, values = features(text)
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0
        family, family_confidence = self.families.decide(indices, values)
        language, confidence = self.languages[family].decide(indices, values)
        return language, family_confidence * confidence


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 2000,
    max_languages: int = 200,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a deterministic sample of at most ``max_documents`` rows.

    The sample is stratified evenly across the ``max_languages`` most frequent labels. Rows with no
    label or no letters are ignored, and duplicate rows count once. Only the sample's feature
    vectors are collected to the driver; their size is bounded regardless of text length.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("doc_id", "lang", "text")
    top_languages = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    if not top_languages:
        return LanguageModel(OneVsOneClassifier.fit({}), {})

    label_count = create_map(*(lit(value) for row in top_languages for value in row))[
        col("lang")
    ]
    hashed = labelled.select(xxhash64("doc_id", "text").alias("lot"), "lang", "text")
    candidates = hashed.filter(
        pmod("lot", label_count) < max(1, max_documents // len(top_languages))
    ).distinct()
    examples = map_texts(
        _build_training_examples,
        "array<struct<positions: array<int>, values: array<float>>>",
    )
    sample = (
        candidates.orderBy("lot", "lang")
        .limit(max_documents)
        .select("lang", examples.alias("examples"))
    )
    collected = sample.select("lang", inline("examples")).toArrow()

    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    grouped: dict[str, dict[str, list[Features]]] = {}
    for label, indices, values in zip(
        collected["lang"].to_pylist(), collected["positions"], collected["values"]
    ):
        family_examples = grouped.setdefault(language_to_family.get(label, label), {})
        family_examples.setdefault(label, []).append(
            (indices.values.to_numpy(), values.values.to_numpy())
        )
    pooled = {
        family: [example for group in by_lang.values() for example in group]
        for family, by_lang in grouped.items()
    }
    return LanguageModel(
        OneVsOneClassifier.fit(pooled),
        {
            family: OneVsOneClassifier.fit(by_lang)
            for family, by_lang in grouped.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, both computed from the full ``text`` alone.

    Texts that are null or have no letters get "und" and 0, as do all texts if the model was trained
    without labels. Exact ties resolve to the alphabetically first label. Rows are scored independently,
    without a shuffle. Other columns pass through unless an output column overwrites them.
    """
    predictions = docs.withColumn(
        "lang_pred", map_texts(model.predict, "struct<language: string, score: double>")
    )
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.language"), "score": col("lang_pred.score")}
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose language is identified with at least ``min_score``.

    An undecided stage has a confidence of 0.5, so by default a text is dropped if it has no letters
    or both stages are uncertain. A model trained without labels only drops texts with no letters.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _build_training_examples(text: str) -> list[Features]:
    words = text.split()
    starts = np.linspace(0, len(words), len(EXCERPT_WORDS) + 2, dtype=int)[1:-1]
    excerpts = (
        " ".join(words[start : start + size])
        for start, size in zip(starts, EXCERPT_WORDS)
    )
    return [
        example
        for example in map(features, dict.fromkeys([text, *excerpts]))
        if len(example[0])
    ]
