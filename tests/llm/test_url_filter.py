"""Tests for URL rule matching and verdict propagation to aliases. All pages are synthetic."""

from pyspark.sql.functions import lit

from stopline.llm import queries
from stopline.llm.url_filter import RULE_SCHEMA, extract_declared_aliases, filter_urls
from stopline.llm.urls import url_key
from tests.llm.brute_force import match_url_rule
from tests.llm.corpus import (
    sort_rows,
    collect_sorted,
    read_sample_table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def expected_verdicts(pages) -> list[tuple]:
    matches = [
        (page_id, *match_url_rule(url, queries.URL_RULES)) for page_id, url, *_ in pages
    ]
    return sort_rows((*row[:-1], row[-1] or "allow") for row in matches)


def canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.net/1",
        "://",
        "http://net/2",
        "http://planet/3",
        "http://a.net",
    ]
    urls += ["HTTP://A.Example.NET/en/4?x#y", "http://example.net/EN/5"]
    urls += ["http://myexample.net/en/6", "a://example.com/de/\n8://x.org/fr/"]
    urls += [
        "http://É.org/fr/",
        "http://b.org/fr",
        "http://example.com?/de/",
        "http://c.net:81/7",
    ]
    urls += ["http://" + "a." * 20_000 + "net/" + "/" * 50_000]
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (None, urls[4], "")
    ] * 2
    rules_df = spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    verdicts_df = filter_urls(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)), rules_df
    )
    assert collect_sorted(verdicts_df, *VERDICT_COLUMNS) == expected_verdicts(pages)


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark):
    rules = [
        ("bad.test", None, "block"),
        ("Good.test", "/", "allow"),
        ("good.test", "/", "block"),
    ]
    rules += [(None, "/", "block"), ("one.test", "/", None)]
    pages = [
        (
            1,
            "http://one.test/a",
            '<meta http-equiv="refresh" content="0; url=//two.test/b">',
        ),
        (2, "https://www.two.test/b/", canonical_link("http://hop.test/c")),
        (3, "http://three.test/", canonical_link("http://two.test/b?utm_source=x")),
        (4, "http://bad.test/copy", canonical_link("http://good.test/original")),
        (5, "http://good.test/original", None),
        (6, "http://mirror.test/", canonical_link("http://bad.test/copy")),
        (7, "http://alone.test/", '<a href="http://bad.test/">a plain link</a>'),
    ]
    redirects = [
        ("http://hop.test/c", "http://sub.bad.test/unseen"),
        (None, "http://bad.test"),
    ]
    verdicts_df = filter_urls(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        spark.createDataFrame(rules, RULE_SCHEMA),
        spark.createDataFrame(redirects, "source string, location string"),
    )
    assert collect_sorted(verdicts_df, "page_id", "rule", "verdict", "alias_rule") == [
        (1, None, "block", "bad.test"),
        (2, None, "block", "bad.test"),
        (3, None, "block", "bad.test"),
        (4, "bad.test", "block", None),
        (5, "good.test/", "allow", None),
        (6, None, "allow", "good.test/"),
        (7, None, "allow", None),
    ]


def test_extracts_aliases_from_valid_tags_only(spark):
    htmls = [
        "<LINK HREF='../up?a=1&amp;b=2' REL='alternate Canonical'/>",
        "<meta content=\"5;URL='next'\" http-equiv=Refresh>",
        '<meta http-equiv="refresh" content="30">',
        f"<!-- {canonical_link('/comment')} --><script>'{canonical_link('/script')}'</script>",
        canonical_link("http://[broken"),
    ]
    pages_df = spark.createDataFrame(
        [(0, "http://a.test/x/y", html) for html in htmls], PAGES_SCHEMA
    )
    expected_targets = [("http://a.test/up?a=1&b=2",), ("http://a.test/x/next",)]
    assert (
        collect_sorted(extract_declared_aliases(pages_df), "target") == expected_targets
    )


def test_equivalent_urls_normalize_to_same_key(spark):
    urls = [
        "http://blog.a.test/P?x=1&y=2",
        "https://me@WWW.Blog.a.test:443/P/?y=2&gclid=7&x=1#top",
    ]
    keys = (
        spark.range(1)
        .select(*(url_key(lit(url)) for url in [*urls, "no host"]))
        .first()
    )
    assert tuple(keys) == ("test,a,blog)/P?x=1&y=2", "test,a,blog)/P?x=1&y=2", None)


def test_allows_all_urls_without_rules(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a.test/", canonical_link("/b"))], PAGES_SCHEMA
    )
    verdicts_df = filter_urls(pages_df, spark.createDataFrame([], RULE_SCHEMA))
    assert collect_sorted(verdicts_df, *VERDICT_COLUMNS) == [
        (1, "a.test", "/", None, "allow")
    ]


def test_sample_verdicts_match_brute_force(spark, sample_dir):
    pages = read_sample_table(sample_dir, "pages", "page_id", "url")
    assert collect_sorted(
        queries.url_verdicts(spark, sample_dir), *VERDICT_COLUMNS
    ) == expected_verdicts(pages)
