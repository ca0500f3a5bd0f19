"""URL allow and block rules, indexed by each rule's least frequent literal token.

Each rule is indexed by one token that every matching URL must contain: the least frequent one in
the input URLs. An equi-join on URL tokens finds candidate rules, and only their regular expressions
are evaluated. The cost therefore scales with the number of candidates, not the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
)

from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import filter_not_null

ALLOW, BLOCK = "allow", "block"

_TOKEN = "[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of a rule, as they may match only part of a URL token.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens as the fallback join key for rules with no whole token.
_WILDCARD_TOKEN = ""
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule` and `verdict` columns based on `url`.

    `rules` has `verdict`, `host` and `path`, where `*` matches any characters within that component.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, and block rules win ties. `rule` is the matched rule's host and path.
    Unmatched URLs get a null rule and the default verdict.

    Hosts are ASCII case-insensitive; paths are case-sensitive. A URL that is null or lacks `://` has
    an empty host and path. Rules with a null verdict or host are ignored, and a null path matches
    any path. Duplicate rows are preserved, and each distinct (host, path) is evaluated once.
    """
    parsed_pages = pages.withColumns(
        {
            "host": _lower_ascii(_extract_url_part("://([^/?#]*)")),
            "path": _extract_url_part("://[^/?#]*([^?#]*)"),
        }
    ).drop("rule", "verdict")
    distinct_urls = parsed_pages.select("host", "path").distinct()
    url_tokens = distinct_urls.withColumn(
        "token", explode(_extract_tokens(concat("host", "path"), _TOKEN))
    )

    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = (
        join_skewed(url_tokens, index_rules(rules, url_tokens), "token")
        .filter(regexp_like(concat("host", "path"), "pattern"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return join_skewed(parsed_pages, best_matches, ["host", "path"], "left").select(
        *(f"`{name}`" for name in parsed_pages.columns),
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each `rule` with its `verdict`, regex `pattern` and least frequent `token`."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    pattern = format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s",
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens = filter_not_null(rules, ["verdict", "host"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(_extract_tokens(concat_ws("/", host, path), _WHOLE_TOKEN)).alias(
            "token"
        ),
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        join_skewed(rule_tokens, url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(min_by("token", sort_key).alias("token"))
    )


def _extract_url_part(pattern: str) -> Column:
    return coalesce(regexp_extract("url", pattern, 1), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _LETTERS.upper(), _LETTERS)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(pattern), 0), array(lit(_WILDCARD_TOKEN))
    )


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
