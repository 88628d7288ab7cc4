"""Rule-based quality filtering: remove lines that violate a rule, then reject documents that lose too much text."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    regexp_count,
    split,
    struct,
    transform,
    when,
)

from tickgrid.llm.texts import map_texts, evaluate_once, sanitized_text

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
WORD_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Sentence terminators in Latin, Arabic, Devanagari and East Asian scripts.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["')\]»”’]*(\s|$)|[:;]\s*$|[。！？]"""
# Markup characters, and each character of repeated punctuation such as "!!!".
NOISE_PATTERN = rf"[{SYMBOLS}]|[!?](?:(?=[!?])|(?<=[!?].))"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"\s[|>»›•·/](?=\s|$)"
# Link labels that count as navigation when they make up the whole line.
MENU_ENTRIES = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

MAX_NOISE_SHARE = 0.1
MAX_MENU_ENTRY_CHARS = 25
MAX_BOILERPLATE_CHARS = 160


def is_navigation(line: Column) -> Column:
    """Match a standalone navigation link, or a line of short entries with at least two separators."""
    is_menu = evaluate_once(
        regexp_count(line, lit(MENU_SEPARATOR_PATTERN)),
        lambda n_separators: (n_separators >= 2)
        & (length(line) <= MAX_MENU_ENTRY_CHARS * (n_separators + 1.0)),
    )
    return is_menu | line.rlike(rf"(?i)\A\W*(?:{'|'.join(MENU_ENTRIES)})\W*\z")


def is_boilerplate(line: Column) -> Column:
    """Match a short line containing a boilerplate phrase. Long lines are exempt, as they may be real content on that topic."""
    return (length(line) <= MAX_BOILERPLATE_CHARS) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Match a line with no sentence terminator, or with more than two noise characters exceeding ``MAX_NOISE_SHARE``."""
    noise_count = regexp_count(line, lit(NOISE_PATTERN))
    return ~line.rlike(SENTENCE_END_PATTERN) | (
        noise_count > greatest(MAX_NOISE_SHARE * length(line), lit(2))
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityPolicy:
    """Line removal rules and document-level thresholds. A removed line is attributed to the first rule it matches."""

    line_rules: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=LINE_RULES.copy
    )
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add the cleaned text, line removal reasons and a keep/drop decision to ``docs``.

    - ``clean_text`` contains the lines that violate no rule, including blank lines.
    - ``removed_lines`` lists the 0-based ``line`` number and the ``rule`` of each removed line.
    - ``lost_share`` is the fraction of all line characters that were removed.
    - The :func:`word_statistics` columns describe the original text. ``base_failed`` is true if it
      has too few words or too many repeated words.
    - ``kept`` is true if the base check passed and ``lost_share`` is within the limit.

    Null text is treated as empty: it has no words, loses nothing and is not kept. Values exactly at a
    threshold pass. Rows are evaluated independently, with no length limit and no shuffle. Other
    columns pass through unless an output column overwrites them.
    """

    def classify_line(line: Column, line_number: Column) -> Column:
        violations = (
            when(predicate(line), name) for name, predicate in policy.line_rules.items()
        )
        rule = when(line.rlike(r"\S"), coalesce(*violations, lit(None).cast("string")))
        return struct(line_number.alias("line"), rule.alias("rule"), line.alias("text"))

    # Reuse two output columns for intermediate results, so that no temporary name can collide with an input column.
    statistics_schema = (
        f"struct<{', '.join(f'{name}: bigint' for name in WORD_STATISTICS)}>"
    )
    annotated = docs.withColumn(
        "n_words", map_texts(word_statistics, statistics_schema)
    )
    annotated = annotated.withColumn(
        "removed_lines", transform(split(sanitized_text(), "\n"), classify_line)
    )

    lines = col("removed_lines")
    removed = F.filter(lines, lambda line: line.rule.isNotNull())
    cleaned = annotated.withColumns(
        {
            **{name: col("n_words")[name] for name in WORD_STATISTICS},
            "clean_text": array_join(
                F.filter(lines, lambda line: line.rule.isNull()).text, "\n"
            ),
            "removed_lines": transform(removed, lambda line: line.dropFields("text")),
            "lost_share": _characters(removed) / greatest(_characters(lines), lit(1)),
        }
    )
    n_words = col("n_words")
    base_failed = (n_words < policy.min_words) | (
        100 * col("n_repeat_words") > policy.max_repeat_percent * n_words
    )
    should_keep = ~base_failed & (col("lost_share") <= policy.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": should_keep})


def clean_and_filter_documents(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with ``text`` cleaned and other columns unchanged."""
    assessed = assess_quality(docs.select(struct("*").alias("row"), "text"), policy)
    cleaned = assessed.select(
        col("row").withField("text", col("clean_text")).alias("row"), "kept"
    )
    # Use explode instead of filter: predicate pushdown would evaluate the rules several times, but a generator is not pushed down.
    return cleaned.select(
        explode(array_repeat("row", col("kept").cast("int"))).alias("row")
    ).select("row.*")


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Compute the ``WORD_STATISTICS`` counts, splitting words on ASCII whitespace.

    Returns the number of words, word characters, symbols, non-blank lines that duplicate an earlier
    line, and words covered by a repeated 5-gram.
    """
    content = text.encode()
    words = content.split()
    n_whitespace = len(content) - len(content.translate(None, b" \t\n\v\f\r"))
    n_symbols = len(content) - len(content.translate(None, SYMBOLS.encode()))
    lines = [line for line in content.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS)))


def _characters(lines: Column) -> Column:
    return aggregate(lines, lit(0), lambda acc, line: acc + length(line.text))
