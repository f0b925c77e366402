"""Tests that compare the URL filter's range join with brute-force rule matching. The URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from fleettrail.llm import queries, url_filter
from fleettrail.llm.prefix_sweep import find_matching_prefixes
from tests.llm.support import read_saved_rows, table, write_corpus
from tests.support import make_df

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://.net/",
    "http://example.net?x=/en/",
    "http://EXAMPLE.Net/en/a#/b",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net.evil.test/en/",
    "http://É.example.com/de/\n😀?a://b",
    "http://a@example.net/en/",
    "http://x.org/fr/" + "long/" * 20_000,
]


def brute_force_match_rules(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), action, rule_host + rule_path)
        for action, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_default_rule_verdicts_match_brute_force(spark, medium_data, tmp_path):
    urls = [*EDGE_CASE_URLS, *(row[1] for row in read_saved_rows(medium_data, "pages"))]
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=list(enumerate(urls)))
    ).orderBy("page_id")
    assert [row[1:] for row in verdicts_df.collect()] == [
        brute_force_match_rules(url, url_filter.DEFAULT_RULES) for url in urls
    ]
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|RDD", plan)


def test_handles_deeply_nested_rules_and_skewed_urls(spark):
    rng = random.Random(1)

    def make_host_and_path(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("é/", k=rng.randrange(max_path_length)))

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3, 5)) for _ in range(400)
    ]
    urls = ["http://" + "".join(make_host_and_path(4, 7)) for _ in range(2_000)] + [
        "http://a.b/é"
    ] * 1_000
    rules_df = make_df(
        spark, {"action": "string", "host": "string", "path": "string"}, rules
    )
    verdicts_df = url_filter.apply_url_rules(
        table(spark, "pages", list(enumerate(urls))), rules_df
    ).orderBy("page_id")
    assert [row[1:5] for row in verdicts_df.collect()] == [
        brute_force_match_rules(url, rules) for url in urls
    ]


def test_prefix_stack_depth_can_exceed_bitmask_word_size(spark):
    prefixes_df = spark.range(150).selectExpr(
        "repeat('a', int(id)) AS prefix", "'' AS tag"
    )
    probes_df = spark.range(0, 200, 13).selectExpr(
        "repeat('a', int(id)) || 'b' AS key", "id AS row"
    )
    for row_id, stack in find_matching_prefixes(probes_df, prefixes_df).collect():
        assert [level.prefix for level in stack] == [
            "a" * length for length in range(min(row_id + 1, 150))
        ]


def test_ports_do_not_bypass_rules_and_edge_case_rows_get_verdicts(spark):
    rules_df = url_filter.build_rule_table(
        spark,
        [("allow", "Good.test", None), ("block", None, "/"), ("maybe", "test", "/")],
    )
    rows = [
        (None, "http://good.test"),
        *[(1, "http://me@good.test.:80/")] * 2,
        (2, "http://test/"),
    ]
    pages_df = table(spark, "pages", rows).withColumns(
        dict.fromkeys(["host", "row", "key"], F.lit("own"))
    )
    verdicts_df = url_filter.apply_url_rules(
        pages_df, rules_df, default_verdict="block"
    ).orderBy("page_id")
    assert verdicts_df.select("rule", "verdict").collect() == [
        ("good.test", "allow"),
        (None, "allow"),
        (None, "block"),
    ]
    assert (
        url_filter.apply_url_rules(pages_df, url_filter.build_rule_table(spark, []))
        .filter("verdict = 'allow'")
        .count()
        == 3
    )
