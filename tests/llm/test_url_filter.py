import re

import numpy as np
import pytest

from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import get_executed_plan, values
from tillhouse.llm.queries import url_verdicts
from tillhouse.llm.url_filter import propagate_host_trust, classify_urls

# All hosts, rules and links in this module are synthetic test data.
RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("allow", "good.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", "test", None),
]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(
        RULES, "verdict string, host string, path string"
    ).coalesce(1)


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return with_conflicting_columns(df).selectExpr("*", "1 AS host", "2 AS verdict")


def test_longest_matching_rule_takes_precedence(spark, rules):
    expected = {
        "HTTP://A.Example.NET/en/x?/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://other.net?next=http://x.net/": ("other.net", "", None, "allow"),
        "https://planet/": ("planet", "/", None, "allow"),
        "x://tie.test/"
        + "a" * 100_000: ("tie.test", "/" + "a" * 100_000, "tie.test/", "block"),
        "ftp://É.test#/": ("É.test", "", None, "allow"),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, "allow")),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    classified_df = classify_urls(
        make_pages_df(spark, [*rows, rows[0], (None, None, "")]), rules
    )
    assert values(classified_df, "page_id", "host", "path", "rule", "verdict") == [
        (None, *expected[None]),
        *((page_id, *expected[url]) for page_id, url, _ in [rows[0], *rows]),
    ]


def test_handles_skewed_host_when_rules_are_too_large_to_broadcast(spark, as_if_large):
    rule_rows = [
        ("block" if n % 3 else "allow", "big.com", f"/u/{n}")
        for n in range(1, 20_000, 2)
    ]
    rule_rows += [("block", "com", "/u/2"), ("allow", "www.big.com", ""), rule_rows[0]]
    urls = [
        (("big.com", "www.big.com", f"{n}.com")[n % 3], f"/u/{37 * n}")
        for n in range(900)
    ]

    def find_longest_match(host, path):
        matches = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rule_rows
            if path.startswith(prefix) and f".{host}".endswith(f".{domain}")
        ]
        return max(matches)[2] if matches else None

    classified_df = classify_urls(
        make_pages_df(
            spark,
            [(n, f"http://{host}{path}", None) for n, (host, path) in enumerate(urls)],
        ),
        spark.createDataFrame(rule_rows, "verdict string, host string, path string"),
    )
    assert values(classified_df, "page_id", "rule") == [
        (n, find_longest_match(*url)) for n, url in enumerate(urls)
    ]


@pytest.mark.parametrize("settings", [{"damping": 1}, {"tolerance": 0}])
def test_rejects_settings_that_prevent_convergence_on_cycles(spark, settings):
    edges_df = spark.sql(
        "VALUES ('a', 'b', 1), ('b', 'a', 1) AS edges(source, target, weight)"
    )
    with pytest.raises(ValueError, match="damping"):
        propagate_host_trust(
            edges_df, spark.sql("SELECT 'a' AS host, 'allow' AS verdict"), **settings
        )


def test_distrust_propagates_backward_and_blocks_unless_trust_is_higher(spark, rules):
    outlinks = {
        "shady.test": ["spam.net"],
        "fan.test": ["Shady.test", "fan.test"],
        "good.test": ["news.test"],
        "news.test": ["spam.net"],
        "ads.net": ["victim.test"],
        "victim.test": [],
    }
    rows = [
        (
            1,
            f"http://{host}/",
            "".join(f'<A class=x HREF="https://{target}/p">' for target in targets),
        )
        for host, targets in outlinks.items()
    ]
    unmatched_df = classify_urls(make_pages_df(spark, rows), rules).where(
        "rule IS NULL"
    )
    assert values(unmatched_df, "host", "verdict", "trust", "distrust") == [
        ("fan.test", "block", 0, pytest.approx(0.85 * 0.425)),
        ("news.test", "allow", 0.85, 0.425),
        ("shady.test", "block", 0, 0.425),
        ("victim.test", "allow", 0, 0),
    ]


def test_small_distrust_contributions_accumulate_after_fan_out(spark, rules):
    intermediate_hosts = [f"fan{i}.test" for i in range(1000)]
    rows = [
        (1, f"http://{host}/", '<a href="//spam.net/">') for host in intermediate_hosts
    ]
    rows.append(
        (
            2,
            "http://hub.test/",
            "".join(f'<a href="//{host}/">' for host in intermediate_hosts),
        )
    )
    blocked_df = classify_urls(make_pages_df(spark, rows), rules).where(
        "verdict = 'block'"
    )
    assert values(blocked_df, "host", "distrust") == [
        ("hub.test", pytest.approx(0.85**2))
    ]


def test_scores_match_exact_pagerank_solution(spark):
    weights = np.random.default_rng(0).integers(0, 4, (8, 8)) * (
        1 - np.eye(8, dtype=int)
    )
    edges = [(str(a), str(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    scores_df = propagate_host_trust(
        spark.createDataFrame(
            edges, "source string, target string, weight long"
        ).coalesce(1),
        spark.sql(
            "VALUES ('0', 'allow'), ('1', 'allow'), ('7', 'block') AS s(host, verdict)"
        ),
        damping=0.4,
        tolerance=1e-3,
    )
    seeds = np.eye(8)
    pagerank_inputs = {
        "trust": (weights, seeds[0] + seeds[1]),
        "distrust": (weights.T, seeds[7]),
    }
    for column, (adjacency, seed_vector) in pagerank_inputs.items():
        expected = np.linalg.solve(
            np.eye(8) - 0.4 * adjacency.T / adjacency.sum(axis=1), seed_vector
        )
        actual = [score for _, score in values(scores_df, "host", column)]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_handles_empty_pages_or_rules(spark, rules):
    assert classify_urls(make_pages_df(spark, []), rules).count() == 0
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.net/", "")]), rules.limit(0)
    )
    assert values(classified_df, "verdict") == [("allow",)]


def test_url_verdicts_applies_rules_without_python_udfs(spark, small_data):
    patterns = {
        "example.net/en/": r"[/.]example\.net/en/",
        "example.com/de/": r"[/.]example\.com/de/",
        "org/fr/": r"\.org/fr/",
        "net/": r"\.net/",
    }
    classified_df = url_verdicts(spark, small_data)
    assert values(classified_df, "page_id", "rule") == [
        (
            page_id,
            next(
                (rule for rule, pattern in patterns.items() if re.search(pattern, url)),
                None,
            ),
        )
        for page_id, url in sorted(read_rows(small_data, "pages", "page_id", "url"))
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(classified_df))
