"""URL allow and block rules, propagated to all aliases of a page.

URLs are aliases if they normalize to the same key, or if they are connected by redirects and
canonical links, transitively and in either direction. A rule that matches a page directly always
takes precedence. A page with no matching rule is blocked if any of its aliases is blocked, unless
another alias is explicitly allowed.
"""

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from stopline.llm.components import connected_components
from stopline.llm.urls import extract_host, extract_path, url_key
from stopline.operators.hints import with_join_hint
from stopline.sources.workspace import scratch_tables, write_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Prefilter so that only pages that might declare an alias reach the HTML parser.
ALIAS_HINT_PATTERN = r"(?i)<(link|meta)\s[^<>]*(canonical|refresh)"
REFRESH_TARGET_PATTERN = re.compile(
    r"""^[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages` (page_id, url, html).

    `rules` has host, path and verdict columns. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest matching rule wins, and allow wins ties.
    `redirects` contains additional URL pairs, such as a crawler's log of HTTP redirects.

    Returns page_id, url, host, path, rule (the direct match, or null), verdict, alias_rule (the
    rule inherited from an alias, or null) and alias_group (the smallest `url_key` among the page's
    aliases). Every row gets a verdict, including duplicates and rows with a null id. A row without
    a host has no rule or aliases and is allowed. Rules with no host or an unknown verdict are
    ignored.
    """
    with scratch_tables(pages.sparkSession, "url-filter") as stage:
        links = extract_declared_aliases(pages)
        links = stage(links if redirects is None else links.union(redirects))
        linked_urls = links.select(
            explode(array(*links.columns)).alias("url")
        ).distinct()
        urls = pages.select("page_id", "url", lit(True).alias("is_page"))
        urls = stage(
            _parse_urls(urls.unionByName(linked_urls, allowMissingColumns=True))
        )
        components = connected_components(
            links.select(*(url_key(col(column)) for column in links.columns))
        )
        urls = urls.join(_match_rules(urls, rules), "row", "left")
        urls = urls.join(components.toDF("key", "root"), "key", "left")
        urls = stage(
            urls.withColumn("alias_group", coalesce("root", "key")).drop("root", "key")
        )

        precedence = struct(
            (col("verdict") != ALLOW).alias("blocks"), "rule", "verdict"
        )
        matched_urls = urls.dropna(subset="rule")
        group_rules = matched_urls.groupBy("alias_group").agg(
            F.min(precedence).alias("by")
        )
        pages_with_rules = urls.filter("is_page").join(
            stage(group_rules), "alias_group", "left"
        )
        return write_table(
            pages_with_rules.select(
                "page_id",
                "url",
                "host",
                "path",
                "rule",
                coalesce("verdict", "by.verdict", lit(ALLOW)).alias("verdict"),
                when(col("rule").isNull(), col("by.rule")).alias("alias_rule"),
                "alias_group",
            )
        )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return a (url, target) row for each canonical link and meta refresh in a page's HTML."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [
                _extract_alias_targets(url.as_py(), html.as_py())
                for url, html in zip(*batch.columns)
            ]
            targets = pa.array(targets, pa.list_(pa.string()))
            yield pa.record_batch({"url": batch["url"], "targets": targets})

    candidate_pages = (
        pages.select("url", "html")
        .dropna()
        .filter(col("html").rlike(ALIAS_HINT_PATTERN))
    )
    parsed = candidate_pages.mapInArrow(
        parse_partition, "url string, targets array<string>"
    )
    return parsed.select("url", explode("targets").alias("target"))


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = col("url")
    return urls.withColumns(
        {
            "row": monotonically_increasing_id(),
            "host": extract_host(url),
            "path": extract_path(url),
            "key": url_key(url),
        }
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (row, rule, verdict) for each matched URL's best rule, joining on host suffixes."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        extract_host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rule_count, max_labels = rules.agg(
        count("*"), F.max(size(split("domain", r"\.")))
    ).first()
    suffixes = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, (max_labels or 1) + 1)
    ]
    domains = urls.withColumn("domain", explode(array_distinct(array(*suffixes))))
    matches = domains.join(with_join_hint(rules, rule_count), "domain")
    matches = matches.filter(startswith("path", "prefix"))
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("row").agg(F.max(precedence).alias("own"))
    return best_matches.select("row", "own.rule", "own.verdict")


class _AliasTagParser(HTMLParser):
    """Collects URLs from canonical link and meta refresh tags, ignoring comments and scripts."""

    def __init__(self):
        super().__init__()
        self.addresses: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.addresses.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            self.addresses += REFRESH_TARGET_PATTERN.findall(
                attributes.get("content", "")
            )


def _extract_alias_targets(url: str, html: str) -> list[str]:
    """Return a page's declared aliases resolved against `url`, or an empty list if parsing fails."""
    parser = _AliasTagParser()
    try:
        parser.feed(html)
        return [urljoin(url, target.strip()) for target in parser.addresses]
    except (AssertionError, ValueError):
        return []
