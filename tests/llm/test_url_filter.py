import re

import pyarrow as pa
import pytest

from tests.llm.corpus import physical_plan, table, with_conflicting_columns
from waybill.llm.queries import URL_RULES
from waybill.llm.url_filter import (
    TreeSettings,
    fit_templates,
    classify_urls,
    match_templates,
)

URL_SCHEMA = pa.schema({"url": pa.string(), "bad": pa.bool_()})
TWO_LEVEL_SETTINGS = TreeSettings(levels=2)


def make_section_urls(
    host: str, section: str, num_pages: int, num_bad: int
) -> list[tuple]:
    return [
        (f"https://{host}.example/{section}/{n}.html?x={n}", n < num_bad)
        for n in range(num_pages)
    ]


@pytest.fixture(scope="module")
def crawl(spark):
    rows = [
        *make_section_urls("mixed", "casino", 40, 38),
        *make_section_urls("mixed", "pills", 40, 37),
        *make_section_urls("mixed", "news", 200, 2),
        *make_section_urls("even", "de", 50, 5),
        *make_section_urls("even", "fr", 50, 6),
        *make_section_urls("tiny", "once", 1, 1),
        *((f"http://slugs.example/p/{a}{b}", None) for a in "klmnop" for b in "qrstuv"),
        ("http://deep.example" + "/x" * 500, True),
        ("http://even.example", None),
        (None, False),
    ]
    return with_conflicting_columns(table(spark, rows, URL_SCHEMA))


@pytest.fixture(scope="module")
def tree(crawl):
    return fit_templates(crawl, TWO_LEVEL_SETTINGS)


@pytest.fixture(scope="module")
def templates(crawl, tree):
    return match_templates(crawl, tree)


def test_variable_segments_become_wildcards_and_similar_branches_merge(templates):
    assert {(row.host.split(".")[0], row.template) for row in templates.collect()} == {
        ("mixed", "/{casino..pills}/*.html"),
        ("mixed", "/news/*.html"),
        ("even", "/{de..fr}/*.html"),
        ("even", ""),
        ("tiny", "/*/*"),
        ("slugs", "/p/*"),
        ("deep", "/*/*"),
        ("", ""),
    }


def test_purity_is_smoothed_towards_parent(templates):
    global_purity = 90 / (383 + 10)
    host_purity = (77 + 10 * global_purity) / (280 + 10)
    row = templates.where("shape = '/casino/*.html'").first()
    assert (row.purity, row.labelled) == (
        pytest.approx((75 + 10 * host_purity) / (80 + 10)),
        80,
    )


def test_tree_is_identical_without_broadcast_joins(
    crawl, templates, without_broadcasts
):
    matched = match_templates(crawl, fit_templates(crawl, TWO_LEVEL_SETTINGS))
    assert set(matched.collect()) == set(templates.collect())


def test_unseen_paths_match_wildcards_or_fall_back_to_deepest_ancestor(spark, tree):
    expected = [
        ("http://slugs.example/p/never-seen", "/p/*", "allow"),
        ("http://slugs.example/p", "/p", "allow"),
        ("http://mixed.example/casino/never-seen", "/{casino..pills}", "block"),
        ("http://mixed.example/other/casino", "", "allow"),
        ("http://unknown.example/casino/1.html", None, "allow"),
    ]
    classified = classify_urls(
        table(spark, [row[:1] for row in expected], URL_SCHEMA), tree
    )
    assert sorted(classified.select("url", "template", "verdict").collect()) == sorted(
        expected
    )


def test_unseen_pages_matching_mostly_bad_templates_are_blocked(spark, tree):
    expected = {
        "http://MIXED.example/pills/987654.html": "block",
        "http://mixed.example/news/987654.html": "allow",
        "http://tiny.example/once/0.html": "allow",
        "http://unknown.example/pills/1.html": "allow",
    }
    classified = classify_urls(table(spark, zip(expected), URL_SCHEMA), tree)
    assert dict(classified.select("url", "verdict").collect()) == expected


def test_longest_matching_rule_applies_and_edge_case_urls_are_parsed(spark, tree):
    expected = [
        (
            "http://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://a.com/de/\nx://b", "a.com", "/de/\nx://b", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://Ä.org?/es/", "Ä.org", "", None, "allow"),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = with_conflicting_columns(
        table(spark, [row[:1] for row in expected], URL_SCHEMA)
    )
    classified = classify_urls(pages, tree, URL_RULES).collect()
    actual = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {(row.shape, row["with.dot"]) for row in classified} == {("extra", "extra")}


def test_plan_has_no_python_udfs(spark, tree):
    pages = spark.range(3).selectExpr("string(id) AS url")
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(classify_urls(pages, tree))
    )


def test_empty_input(spark):
    pages = table(spark, [], URL_SCHEMA)
    assert classify_urls(pages, fit_templates(pages), URL_RULES).collect() == []
