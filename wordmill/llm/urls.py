"""URL allow/block filtering, with rules propagated to aliases found through redirects and canonical links."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from wordmill.llm.columns import ascii_lower
from wordmill.llm.components import with_components
from wordmill.runtime.joins import lookup
from wordmill.runtime.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Also consume comments and scripts, so that tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that :func:`filter_urls` expects."""
    schema = pa.schema([(name, pa.string()) for name in Rule._fields])
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str | None = "html",
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each page, plus any ``alias_rule`` inherited from an alias.

    ``rules`` has the columns of :class:`Rule` and may be of any size. The host runs from the first ``://`` to the
    next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues up to ``?`` or ``#``. The longest matching
    rule wins, with ties resolved in favour of allow.

    URLs are aliases if they are connected by ``redirects`` (``source, target``), canonical links or meta refresh tags,
    in either direction and including through URLs that are not in ``pages``. A page with no matching rule is blocked
    if one of its aliases is. An explicit allow takes precedence: it is never overridden, and it propagates to aliases
    that have no rule of their own. All other pages get the ``default``.

    A null URL or one without ``://`` has an empty host and path, no rule and no aliases. Null HTML has no links.
    Rules and redirects containing nulls are ignored. Every row gets a verdict, including duplicates and null ids.
    URLs and HTML are never truncated, and other columns are ignored. Empty input returns no rows.
    """
    url = col(url_column)
    targets = (
        declared_targets(col(html_column), url)
        if html_column
        else array().cast("array<string>")
    )
    page_urls = pages.select(
        col(id_column).alias("page_id"),
        normal_url(url).alias("node"),
        targets.alias("targets"),
    )
    page_urls = materialize(page_urls, "urls")

    links = page_urls.select(
        col("node").alias("source"), explode("targets").alias("target")
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = links.select(
        *(normal_url(col(column)).alias(column) for column in ("source", "target"))
    )
    links = materialize(links.filter("source != target").distinct(), "links")

    nodes = (
        page_urls.select("node")
        .union(links.select(explode(array("source", "target"))))
        .dropna()
        .distinct()
    )
    nodes = materialize(
        with_components(_match_rules(materialize(nodes, "urls"), rules), links),
        "aliases",
    )
    # "allow" sorts before "block", which gives it precedence.
    alias_rules = nodes.groupBy("component").agg(
        F.min("ruling").alias("inherited"), count("*").alias("size")
    )
    alias_rules = materialize(
        alias_rules.filter("size > 1 AND inherited IS NOT NULL").drop("size"), "rulings"
    )
    verdicts = lookup(nodes, alias_rules, ["component"], salt_by=["node"]).drop(
        "component"
    )
    verdicts = materialize(
        verdicts.filter("ruling IS NOT NULL OR inherited IS NOT NULL"), "rulings"
    )
    return lookup(page_urls, verdicts, ["node"], salt_by=["page_id"]).select(
        "page_id",
        url_host(col("node")).alias("host"),
        url_path(col("node")).alias("path"),
        "ruling.rule",
        coalesce("ruling.verdict", "inherited.verdict", lit(default)).alias("verdict"),
        when(col("ruling").isNull(), col("inherited.rule")).alias("alias_rule"),
    )


def url_host(url: Column) -> Column:
    return coalesce(ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def url_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def normal_url(url: Column) -> Column:
    """Normalize a URL by dropping the fragment and lowercasing the scheme and host; null if it has no ``://``."""
    scheme, rest = ascii_lower(substring_index(url, "://", 1)), regexp_extract(
        url, "://[^/?#]*([^#]*)", 1
    )
    return when(url.contains("://"), concat(scheme, lit("://"), url_host(url), rest))


def declared_targets(html: Column, url: Column) -> Column:
    """Extract the absolute target URLs of a page's canonical links and meta refresh tags."""

    def extract_reference(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            lower(_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_target = regexp_extract(_attribute(tag, "content"), _REFRESH_TARGET, 1)
        raw_reference = when(is_canonical, _attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(trim(raw_reference), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_TAGS), 1), "")
    references = F.filter(
        transform(tags, extract_reference), lambda reference: reference != ""
    )
    return transform(references, lambda reference: resolve_url(url, reference))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL, following RFC 3986."""
    origin, base_path = regexp_extract(base, "(?s)^.*?://[^/?#]*", 0), url_path(base)
    path, query_and_fragment = regexp_extract(reference, "^[^?#]*", 0), regexp_extract(
        reference, "(?s)[?#].*", 0
    )
    base_dir = regexp_extract(base_path, "(?s)^(.*)/", 1)
    merged_path = when(path.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    return (
        when(reference.rlike(f"^{_SCHEME}"), reference)
        .when(
            reference.startswith("//"),
            concat(substring_index(base, "//", 1), reference),
        )
        .when(reference.startswith("#"), base)
        .when(path == "", concat(origin, base_path, query_and_fragment))
        .otherwise(
            concat(origin, _without_dot_segments(merged_path), query_and_fragment)
        )
    )


def _without_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(
        regexp_replace(substr(path, lit(2)), r"(?:^|/)\.\.?\z", "$0/"), "/"
    )
    return aggregate(segments, lit(""), apply_segment)


def _attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return regexp_replace(value, r"""^["']|["']\z""", "")


def _match_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``ruling``, a struct of ``verdict`` and ``rule``, to distinct URLs; it is null where no rule matches.

    Each URL is exploded into its host suffixes, and its path is truncated to each prefix length in that suffix's
    rules. Both joins are equi-joins, which avoids a cross product for sites with many pages and many rules.
    """
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    verdict = verdict.otherwise(
        raise_error(lit(f"a rule's verdict must be {ALLOW} or {BLOCK}"))
    )
    rules = rules.select(*Rule._fields).dropna().filter("host != ''")
    rules = rules.groupBy(
        ascii_lower(col("host")).alias("suffix"), col("path").alias("prefix")
    )
    rules = materialize(rules.agg(F.min(verdict).alias("verdict")), "rules")
    lengths = materialize(
        rules.select("suffix", length("prefix").alias("length")).distinct(), "rules"
    )
    max_labels = lengths.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1

    parts = nodes.select(
        "node", url_host(col("node")).alias("host"), url_path(col("node")).alias("path")
    )
    suffixes = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    candidates = lookup(
        parts.withColumn("suffix", explode(suffixes)),
        lengths,
        ["suffix"],
        "inner",
        salt_by=["node"],
    )
    candidates = candidates.select(
        "node", "suffix", left("path", "length").alias("prefix")
    )
    rule = concat("suffix", "prefix")
    best_match = F.min(
        struct(-length(rule), struct("verdict", rule.alias("rule")).alias("ruling"))
    )["ruling"]
    matches = lookup(candidates, rules, ["suffix", "prefix"], "inner", salt_by=["node"])
    return nodes.join(
        matches.groupBy("node").agg(best_match.alias("ruling")), "node", "left"
    )
