"""Test URL filter verdicts against brute-force rule matching. All hosts are fictitious."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import folder, lowercase_ascii, collect_row_counts, stored, table
from tests.support import get_physical_plan
from trendloom.llm.queries import URL_RULES, url_report
from trendloom.llm.url_filter import build_cascade, evaluate_urls


def brute_force(pages: list[tuple], rules: list[tuple]) -> Counter:
    results = Counter()
    for page_id, url in pages:
        parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (lowercase_ascii(parts[1]), parts[2]) if parts else ("", "")
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        results[
            page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]
        ] += 1
    return results


def collect_verdicts(
    spark, pages: list[tuple], rules: list[tuple], **options
) -> Counter:
    rules_df = table(spark, "verdict string, host string, path string", rules)
    return collect_row_counts(
        evaluate_urls(
            table(spark, "page_id long, url string", pages), rules_df, **options
        )
    )


def test_multilevel_cascade_is_exact_for_known_keys(spark):
    keys_df = spark.range(60_000).selectExpr("string(id) AS key")
    cascade = build_cascade(keys_df.filter("key % 7 = 0"), keys_df)
    assert len(cascade.levels) >= 3
    is_member = cascade.holds(pa.array(map(str, range(60_000))))
    assert is_member.tolist() == [key % 7 == 0 for key in range(60_000)]


def test_matches_brute_force_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
    ]
    urls += ["HTTP://WWW.Example.COM/en/a#b", "http://awww.example.com/en/", "x://com/"]
    urls += [
        "http://badexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
    ]
    urls += [
        "a://x.net/es/b://example.com/",
        "x://a.net/fr",
        "x://a\n.net/fr/\n",
        "x://.net/es/",
    ]
    urls += ["http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000, "x://É.net/"]
    pages = [*enumerate(urls), (None, urls[6]), (3, urls[7]), (3, urls[7])]
    verdicts = collect_verdicts(spark, pages, URL_RULES)
    assert verdicts == brute_force(pages, URL_RULES)
    assert verdicts[6, "www.example.com", "/en/a", "www.example.com/en/", "allow"] == 1
    assert verdicts[7, "awww.example.com", "/en/", "example.com/en/", "block"] == 1


@pytest.mark.parametrize("rules_per_pass", [10_000, 200])
def test_applies_large_rule_sets_in_one_or_more_passes(spark, rules_per_pass):
    pages = [(n, f"https://s{n % 3}.h{n % 400}.test/{n % 7}/{n}") for n in range(3000)]
    rules = [("block", f"h{n}.test", "/") for n in range(0, 400, 2)]
    rules += [("allow", f"s{n % 3}.h{n}.test", f"/{n % 7}/") for n in range(0, 400, 3)]
    assert collect_verdicts(
        spark, pages, rules, rules_per_pass=rules_per_pass
    ) == brute_force(pages, rules)


def test_handles_rule_ties_and_null_fields(spark):
    rules = [
        ("allow", "a.test", "/"),
        ("block", "test", "/xy"),
        (None, "a.test", "/xyz"),
    ]
    rules += [("allow", "b.test", None), ("block", "B.test", ""), ("block", None, "/")]
    pages = [(1, "x://a.test/xyz"), (2, "x://b.test"), (3, None)]
    verdicts = {
        row[0]: row[3:]
        for row in collect_verdicts(spark, pages, rules, default="block")
    }
    assert verdicts == {
        1: ("a.test/", "allow"),
        2: ("b.test", "block"),
        3: (None, "block"),
    }


def test_normalization_prevents_rule_bypass(spark):
    urls = [
        "x://Bad.test:80/",
        "x://good.test@bad.test/",
        "x://bad.test.//",
        "x://bad.test",
    ]
    pages, rules = list(enumerate(urls)), [("block", "bad.test", "/")]
    assert {row[-1] for row in collect_verdicts(spark, pages, rules)} == {"allow"}
    expected = [
        (page_id, "bad.test", "/", "bad.test/", "block") for page_id, _ in pages
    ]
    expected += [(7, "[::1]", "/", None, "allow"), (8, "", "/", None, "allow")]
    pages += [(7, "x://[::1]:80"), (8, None)]
    assert collect_verdicts(spark, pages, rules, normalize=True) == Counter(expected)


def test_normalizes_percent_encoding_and_dot_segments_before_matching(spark):
    paths = {
        "/%65n/%7Ea": "/en/~a",
        "/de/../en/./a": "/en/a",
        "/de/%2e%2E/en/a/..": "/en/",
        "/../../en/.": "/en/",
        "/a" * 50_000 + "/.." * 50_000 + "/en/": "/en/",
        "/en/../de": "/de",
        "/en%2fa/%2565/%c3%bc/%zz+%": "/en%2Fa/%2565/%C3%BC/%zz+%",
        "/.../..en/": "/.../..en/",
    }
    pages = [(n, f"x://%42ad%2etest%2E:80{path}") for n, path in enumerate(paths)]
    verdicts = collect_verdicts(
        spark, pages, [("block", "bad.test", "/en/")], normalize=True
    )
    assert [row[1:3] for row in sorted(verdicts)] == [
        ("bad.test", path) for path in paths.values()
    ]
    assert [row[-1] for row in sorted(verdicts)] == ["block"] * 5 + ["allow"] * 3


def test_empty_tables(spark):
    assert not collect_verdicts(spark, [], URL_RULES)
    assert collect_verdicts(spark, [(1, "x://a/b")], []) == Counter(
        [(1, "a", "/b", None, "allow")]
    )


def test_report_matches_brute_force_without_join_or_shuffle(spark):
    report = url_report(spark, folder())
    assert collect_row_counts(report) == brute_force(
        stored("pages", "page_id", "url"), URL_RULES
    )
    assert not re.search("Join|Exchange|html", get_physical_plan(report))
