"""URL allow and block rules, applied with a sort-merge range join that runs entirely in the JVM.

Reversing the labels of ``example.org`` gives ``org.example.``, a prefix of all its subdomains' keys.
Keys that share a prefix form a contiguous interval in sort order. These intervals are either nested
or disjoint, so the active rules at any point of a sorted sweep form a stack.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    least,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from tickgrid.llm.ranges import KeyRanges
from tickgrid.operators.skew import lookup_join, salted_join
from tickgrid.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each page.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` and can be any size. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule (host plus path)
    wins; ties go to the longer host, then to "block". If no rule matches, ``rule`` is null and the
    verdict is ``default``. Hosts are compared with A-Z lowercased; paths are compared as is.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. Ids may be null
    or duplicated: rows are evaluated independently, with no length limit. Other columns are ignored.
    Rules with no host or an unknown verdict are ignored, and a null rule path matches every path.
    """
    url = col("url").cast("string")
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_urls = materialize(
        pages.select(
            "page_id", url, _lower_ascii(host).alias("host"), path.alias("path")
        )
    )
    rules = materialize(_normalize_rules(rules))

    best_matches = materialize(
        _find_best_matching_rules(
            materialize(parsed_urls.select("host", "path").distinct()), rules
        )
    )
    verdicts = lookup_join(
        best_matches, rules.select("key", "rule", "verdict"), ["key"], row_id="target"
    )
    evaluated = salted_join(
        parsed_urls, verdicts, ["host", "path"], "left", row_id="page_id"
    )
    return evaluated.select(
        *parsed_urls.columns, "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column to ``probes`` with all the distinct ``prefixes`` that match ``key``, shortest first.

    Both inputs have a binary ``key``. Probes and interval endpoints are range-partitioned and sorted
    together, with each interval replicated to every range it overlaps. Every stack entry is a prefix of
    the current key, so the stack is encoded as a bitmask of lengths, and a push or pop toggles one bit.
    """
    key = col("key")
    prefix_length = col("_size")
    upper_bound = concat("key", lit(_UPPER_BOUND_SENTINEL))
    ranges = KeyRanges.balanced(probes.select("key").union(prefixes.select("key")), key)
    max_length = prefixes.agg(F.max(length(key))).first()[0] or 0

    intervals = prefixes.withColumn(
        "_range", explode(sequence(ranges.of(key), ranges.of(upper_bound)))
    )
    endpoints = intervals.select(
        "_range",
        length(key).alias("_size"),
        explode(array(key, upper_bound)).alias("key"),
    )
    events = ranges.deal(
        probes.withColumn("_range", ranges.of(key)).unionByName(
            endpoints, allowMissingColumns=True
        )
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(key, prefix_length.asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length_bit = expr("shiftleft(1L, _size % 64)")
    mask_words = [
        bit_xor(when(shiftright(prefix_length, 6) == i, length_bit)).over(
            running_window
        )
        for i in range(max_length // 64 + 1)
    ]
    probes_with_mask = events.withColumn("_active", array(*mask_words)).filter(
        prefix_length.isNull()
    )

    lengths = sequence(lit(0), least(length(key), lit(max_length)))
    active_lengths = F.filter(
        lengths, lambda n: bit_get(col("_active")[shiftright(n, 6)], n % 64) == 1
    )
    return probes_with_mask.select(
        *probes.columns,
        transform(active_lengths, lambda n: substring(key, 1, n)).alias("stack")
    )


def _find_best_matching_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best rule's ``key`` for each matched host and path, plus a ``target`` hash for salting.

    The first sweep finds the rule hosts that match each target, and the second finds the matching rule
    paths for each of those hosts. Every probe has a unique key, so a hot host is spread over many ranges.
    """
    host_probes = targets.withColumn(
        "key", concat(_reverse_host(col("host")), "path").cast("binary")
    )
    host_prefixes = rules.select(col("scope").cast("binary").alias("key")).distinct()
    host_matches = with_matching_prefixes(host_probes, host_prefixes).select(
        "host", "path", explode("stack").alias("scope")
    )

    path_key = concat(
        _rule_key(col("scope").cast("string"), col("path")), lit("#"), "host"
    )
    path_probes = materialize(host_matches.withColumn("key", path_key.cast("binary")))
    longest_prefix = element_at("stack", -1)
    path_matches = with_matching_prefixes(path_probes, rules).filter(size("stack") > 0)
    best_key = max_by(
        longest_prefix, struct(length(longest_prefix.cast("string")), length("scope"))
    )
    return (
        path_matches.groupBy("host", "path")
        .agg(best_key.alias("key"))
        .withColumn("target", xxhash64("host", "path"))
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate the rest by host and path, with "block" taking precedence."""
    normalized = rules.select(
        _lower_ascii(col("host")).alias("host"), "path", "verdict"
    ).fillna({"path": ""})
    is_valid = (
        col("host").rlike("^[^/?#]+$")
        & ~col("path").rlike("[?#]")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    reversed_host = _reverse_host(col("host"))
    return (
        normalized.filter(is_valid)
        .groupBy("host", "path")
        .agg(verdict.alias("verdict"))
        .select(
            reversed_host.alias("scope"),
            _rule_key(reversed_host, col("path")).cast("binary").alias("key"),
            concat("host", "path").alias("rule"),
            "verdict",
        )
    )


def _lower_ascii(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _rule_key(reversed_host: Column, path: Column) -> Column:
    return concat(reversed_host, lit("?"), path)
