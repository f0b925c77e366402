"""URL filtering with nested allow/block rules on host and path, using a sort-merge range join of built-in functions.

Host keys use reversed labels (``news.example.net`` becomes ``net.example.news.``), so a domain and all its subdomains
form one contiguous key range. A first prefix-matching pass (:mod:`fleettrail.llm.prefix_sweep`) finds the stack of rule
hosts that match each URL. A second pass finds the stack of matching rule paths for each of those hosts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm.expressions import ascii_lower, typed_literal, null_to_empty
from fleettrail.llm.prefix_sweep import find_matching_prefixes

# Each rule is (action, host, path).
DEFAULT_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES
) -> DataFrame:
    """Convert a small list of rules to a DataFrame of ``(action, host, path)``."""
    rules_df = spark.range(1).select(
        F.explode(typed_literal(list(rules), "array<array<string>>")).alias("rule")
    )
    return rules_df.selectExpr(
        "rule[0] AS action", "rule[1] AS host", "rule[2] AS path"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url`` per distinct ``(page_id, url)``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased. The path runs from
    there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``. A rule ``(action, host,
    path)`` matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host and then by ``block``. A null rule path is treated as empty, and
    rules with a missing host or an unknown action are ignored.

    If no rule matches, ``rule`` is null. Matching then falls back to the host without userinfo, port and trailing dot,
    so that these cannot be used to bypass a rule. If that also fails, the verdict is ``default_verdict``. Other columns
    are ignored, long URLs are not truncated, and empty input returns no rows.
    """
    rules = rules.filter(
        "action IN ('allow', 'block') AND host <> '' AND NOT host RLIKE '[/?#]'"
    ).select(
        "action",
        _host_key(ascii_lower(F.col("host"))).alias("host_key"),
        null_to_empty("path").alias("path"),
    )
    host = _extract_host(F.col("url"))
    host_variants = F.array_distinct(
        F.array(host, F.regexp_replace(host, r"(?s)^.*@|\.?(?::[0-9]*+)?\z", ""))
    )
    urls = (
        pages.select("page_id", "url")
        .distinct()
        .select("*", F.posexplode(host_variants).alias("attempt", "spelling"))
    )
    host_matches = find_matching_prefixes(
        urls.select(
            _host_key(F.col("spelling")).alias("key"),
            F.struct("page_id", "url", "attempt").alias("row"),
        ),
        rules.selectExpr("host_key AS prefix", "'' AS tag"),
    )

    # A host cannot contain "?", so it is a safe delimiter between host and path.
    exploded_hosts = host_matches.select(
        "row", F.explode_outer("stack.prefix").alias("host_key")
    )
    key = F.concat(
        null_to_empty("host_key"), F.lit("?"), _extract_path(F.col("row.url"))
    )
    path_matches = find_matching_prefixes(
        exploded_hosts.select(key.alias("key"), "row"),
        rules.selectExpr("concat(host_key, '?', path) AS prefix", "action AS tag"),
    )

    longest_match = F.try_element_at("stack", F.lit(-1))
    rule_host = _host_from_key(F.substring_index(longest_match.prefix, "?", 1))
    rule_name = F.concat(rule_host, F.substring_index(longest_match.prefix, "?", -1))
    is_original_host = F.col("row.attempt") == 0
    precedence = (is_original_host, F.length(rule_name), F.length(rule_host))
    candidate = F.struct(
        *precedence,
        longest_match.tag.alias("action"),
        F.when(is_original_host, rule_name).alias("name")
    )
    best_matches = path_matches.groupBy("row.page_id", "row.url").agg(
        F.max(F.when(longest_match.isNotNull(), candidate)).alias("best")
    )
    return best_matches.select(
        "page_id",
        host.alias("host"),
        _extract_path(F.col("url")).alias("path"),
        F.col("best.name").alias("rule"),
        F.coalesce("best.action", F.lit(default_verdict)).alias("verdict"),
        "url",
    )


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 2)


def _reverse_labels(name: Column) -> Column:
    return F.array_join(F.reverse(F.split(name, r"\.")), ".")


def _host_key(host: Column) -> Column:
    return F.concat(_reverse_labels(host), F.lit("."))


def _host_from_key(key: Column) -> Column:
    return F.substr(_reverse_labels(key), F.lit(2))
