"""URL filtering with an allow/block list of hosts and paths, falling back to rules mined from labelled URLs.

Uses only Spark expressions, joins and Spark's FP-growth, so no Python runs on the executors.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from deedbook.llm.association_rules import join_matching_rules, mine_rules
from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if null or missing `://`."""
    return translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`. Empty if null or missing `://`."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def url_tokens(url: Column | str) -> Column:
    """Extract distinct lowercase alphabetic tokens from the host, path and query, prefixed as in `host:casino`."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        tokens = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "query": _extract_url_part(url, r"://[^?#]*\??([^#]*)"),
    }
    return array_distinct(
        concat(*(tokenize_part(prefix, part) for prefix, part in parts.items()))
    )


def create_rule_table(
    spark: SparkSession, entries: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for `classify_urls` from a short list of (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, entry)) for entry in entries))
    return spark.range(1).select(
        inline(rows.cast("ARRAY<STRUCT<verdict STRING, host STRING, path STRING>>"))
    )


def mine_url_rules(labelled: DataFrame, **thresholds) -> DataFrame:
    """Mine association rules from rows with a `url` and a boolean `blocked`. See `mine_rules` for the thresholds.

    Rows with a null in either column are dropped. URLs are deduplicated and count as blocked if any of their rows is.
    """
    examples = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    verdict = when(col("blocked"), BLOCK).otherwise(ALLOW)
    return mine_rules(
        examples.withColumns(
            {"example": col("url"), "tokens": url_tokens("url"), "verdict": verdict}
        ),
        **thresholds,
    )


def classify_urls(
    pages: DataFrame, list_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence`.

    An entry in `list_rules` (`verdict`, `host`, `path`) matches its host and all subdomains by path prefix. The
    longest match becomes the `rule` and sets the verdict, with block winning ties. If no entry matches, the
    highest-confidence `mined_rule` applies, with ties broken by support. Unmatched, null and empty URLs are
    allowed. URLs are not truncated. Duplicate rows are preserved, existing columns are kept unless they share a
    name with an added column, and empty input produces empty output.
    """
    urls = pages.select("url").where("url IS NOT NULL")
    with ScratchSpace(pages.sparkSession, "urls") as scratch:
        matches = _match_list_rules(urls, list_rules, scratch)
        if mined_rules is not None:
            mined_matches = join_matching_rules(
                urls.withColumn("tokens", url_tokens("url")), mined_rules, scratch
            )
            matches = matches.unionByName(
                mined_matches.selectExpr("url", "rule AS mined"),
                allowMissingColumns=True,
            )
        best_match_agg = struct(
            F.max("listed").alias("listed"), F.max("mined").alias("mined")
        ).alias("strongest")
        matches = materialize(
            matches.groupBy("url").agg(best_match_agg), "url-opinions"
        )

    url = col("page.url")
    best_match = col("opinion.strongest")
    new_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": best_match.listed.rule,
        "verdict": coalesce(
            best_match.listed.verdict, best_match.mined.verdict, lit(ALLOW)
        ),
        "mined_rule": array_join(best_match.mined.tokens, " "),
        "confidence": best_match.mined.confidence,
    }
    joined = (
        pages.drop(*new_columns)
        .alias("page")
        .join(matches.alias("opinion"), url == col("opinion.url"), "left")
    )
    return joined.select(
        "page.*", *(column.alias(name) for name, column in new_columns.items())
    )


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _match_list_rules(
    urls: DataFrame, list_rules: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per URL and matching rule, joining on host suffixes up to the rules' maximum label count."""
    rules = scratch.store(
        list_rules.selectExpr("host AS domain", "path AS prefix", "verdict")
        .dropna()
        .distinct()
    )
    max_labels = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    parsed_urls = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    return (
        lookup_join(
            parsed_urls.withColumn("domain", explode(host_suffixes)), rules, ["domain"]
        )
        .where("startswith(path, prefix)")
        .selectExpr(
            "url",
            "struct(length(domain || prefix) AS length, verdict, domain || prefix AS rule) AS listed",
            "CAST(NULL AS STRUCT<confidence DOUBLE, support DOUBLE, verdict STRING, tokens ARRAY<STRING>>) AS mined",
        )
    )
