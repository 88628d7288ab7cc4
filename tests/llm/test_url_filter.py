import random
import re

from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.samples import (
    get_physical_plan,
    run_reference_sql,
    table,
    sort_rows,
    with_conflicting_columns,
)
from tickgrid.llm import queries
from tickgrid.llm.url_filter import evaluate_url_rules, with_matching_prefixes

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def reference_url_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best[0] + best[1], best[2])
        if best
        else (host, path, None, "allow")
    )


def test_edge_case_urls_get_expected_verdicts(spark):
    # Synthetic URLs, each mapped to its expected (host, path, rule, verdict).
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/1": (
            "example.org",
            "/en/1",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://Ä.com/de/\U0010ffff\n": (
            "Ä.com",
            "/de/\U0010ffff\n",
            "com/de/",
            "block",
        ),
        "://com/fr/http://example.org/es/": (
            "com",
            "/fr/http://example.org/es/",
            "com/fr/",
            "allow",
        ),
        "http://a.com/de/"
        + "x" * 100_000: ("a.com", "/de/" + "x" * 100_000, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (None, 7, 7)]
    pages = with_conflicting_columns(
        table(spark, rows, PAGES), "host", "path", "rule", "verdict"
    )
    result_df = evaluate_url_rules(pages, table(spark, queries.URL_RULES, RULES))
    assert sort_rows(result_df.collect()) == sort_rows(
        (page_id, url, *cases[url]) for page_id, url in rows
    )


def test_deeply_nested_and_tied_rules_match_brute_force(spark):
    rng = random.Random(5)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            rng.choices(["/", "/a", "/é", "/" + "z" * 40], k=rng.randint(0, 5))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"http://{random_host() if rng.random() < 0.6 else 'a.b.a'}{random_path()}"
        for _ in range(3000)
    ]
    result_df = evaluate_url_rules(
        table(spark, enumerate(urls), PAGES), table(spark, rules, RULES)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (n, url, *reference_url_verdict(url, rules)) for n, url in enumerate(urls)
    )


def test_invalid_rules_are_ignored_and_null_path_matches_any_path(spark):
    rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a", "/", None),
        ("a", "/#a", "allow"),
        ("B", None, "allow"),
    ]
    pages = table(spark, enumerate(["x://a/", "x://b", None]), PAGES)
    result_df = evaluate_url_rules(
        pages, table(spark, rules, RULES), default="block"
    ).select("page_id", "rule", "verdict")
    assert sort_rows(result_df.collect()) == [
        (0, None, "block"),
        (1, "b", "allow"),
        (2, None, "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert evaluate_url_rules(
        table(spark, [], PAGES), table(spark, queries.URL_RULES, RULES)
    ).isEmpty()
    assert (
        evaluate_url_rules(
            table(spark, [(1, "x://a/")], PAGES), table(spark, [], RULES)
        )
        .first()
        .verdict
        == "allow"
    )


def test_prefix_matching_uses_one_shuffle_and_no_python_udf_or_join(spark):
    probes, prefixes = (
        table(spark, zip(keys), "key string").select(col("key").cast("binary"))
        for keys in (["abc", "b"], ["a", "abc", "abd", "abcd"])
    )
    matched_df = with_matching_prefixes(probes, prefixes)
    assert get_physical_plan(matched_df).count("Exchange") == 1 and not re.search(
        "Python|Join", get_physical_plan(matched_df)
    )
    assert sort_rows(matched_df.collect()) == [(b"abc", [b"a", b"abc"]), (b"b", [])]


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.url_verdicts(spark, corpus_dir).toArrow(),
        run_reference_sql("url_verdicts", "pages", corpus_dir),
    )
