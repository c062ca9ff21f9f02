import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from lendlake.llm import queries
from lendlake.llm.url_filter import UrlListEntry, classify_urls, mine_block_rules
from tests.llm.support import EDGE_CASE_ROWS, rows_of, register_tables

COLUMN_OPTIONS = {"id_column": "doc_id", "url_column": "text"}


def parts(url):
    without_scheme = (url or "").partition("://")[2]
    host, path, query = re.match("([^/?#]*)([^?#]*)([^#]*)", without_scheme).groups()
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), path, query


def tokens(url):
    components = zip(("host", "path", "query"), parts(url), strict=True)
    return {
        f"{name}:{token}"
        for name, part in components
        for token in re.findall(r"[^\W_]+", part.lower())
    }


def list_verdict(url):
    host, path, _ = parts(url)
    matches = [
        (len(entry.name), entry.name, entry.verdict)
        for entry in queries.URL_LIST
        if (host == entry.host or host.endswith(f".{entry.host}"))
        and path.startswith(entry.path)
    ]
    return (host, path, *max(matches, default=(0, None, None))[1:])


def brute_force_association_rules(labelled, min_support=5, assured=0.0):
    url_counts, support = Counter(), Counter()
    for url, blocked in set(labelled):
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens(url)), size)
        ]
        url_counts.update(itemsets)
        support.update(itemsets * blocked)

    def get_required_support(num_urls):
        critical_value = (
            assured * num_urls + 1.96 * (assured * (1 - assured) * num_urls) ** 0.5
        )
        return max(min_support, 0.95 * num_urls, critical_value)

    candidates = {
        rule: n / url_counts[rule]
        for rule, n in support.items()
        if n >= get_required_support(url_counts[rule])
    }
    return {
        rule: (support[rule], confidence)
        for rule, confidence in candidates.items()
        if not any(
            set(other) < set(rule) and candidates[other] >= confidence
            for other in candidates
        )
    }


def generate_urls(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        site = rng.choice(["bets", "news", "shop", "wiki"])
        tld = rng.choice(["com", "net"])
        topic = rng.choice(["free", "help", "maps"])
        url = f"https://{site}.example.{tld}/{topic}/{rng.randrange(10**6)}"
        yield url, site == "bets" or (site, topic) == ("shop", "free")


@pytest.fixture
def mine(spark):
    return lambda rows: mine_block_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )


def test_mines_minimal_high_confidence_rules_that_classify_unseen_urls(mine, docs):
    labelled = [*generate_urls(600, seed=0), ("https://bets.example.com/help/1", False)]
    rules_df = mine(
        [*labelled, *[("http://copied.example.com/", True)] * 300, (None, None)]
    )
    actual = {
        tuple(row.tokens): (row.support, row.confidence) for row in rules_df.collect()
    }
    assert actual == brute_force_association_rules(
        [*labelled, ("http://copied.example.com/", True)]
    )
    assert {("host:bets",), ("host:shop", "path:free")} <= actual.keys()

    unseen = list(generate_urls(200, seed=1))
    pages_df = docs([(i, url) for i, (url, _) in enumerate(unseen)])
    classified_df = classify_urls(
        pages_df,
        [UrlListEntry("allow", "bets.example.net")],
        rules_df,
        **COLUMN_OPTIONS,
    )
    assert [
        row[1] for row in rows_of(classified_df, "doc_id", "verdict = 'block'")
    ] == [blocked and "bets.example.net" not in url for url, blocked in unseen]


def test_confidence_lower_bound_excludes_low_support_rules(spark):
    labelled = [
        *generate_urls(600, seed=0),
        *((f"http://lucky.com/{i}", True) for i in range(8)),
    ]
    labelled_df = spark.createDataFrame(labelled, "url string, blocked boolean")
    actual = {
        tuple(row.tokens)
        for row in mine_block_rules(labelled_df, min_assured=0.8).collect()
    }
    assert actual == brute_force_association_rules(labelled, assured=0.8).keys()
    assert brute_force_association_rules(labelled).keys() - actual == {("host:lucky",)}


def test_long_url_template_does_not_make_mining_exponential(mine):
    template = "/".join(f"step{i}" for i in range(60))
    blocked = [(f"http://example.com/{template}/{i}", True) for i in range(50)]
    rules_df = mine(
        [*blocked, *((f"http://example.com/{i}", False) for i in range(50))]
    )
    assert set(rows_of(rules_df, "size(tokens)", "support", "confidence")) == {
        (1, 50, 1.0)
    }


def test_mines_jointly_predictive_tokens_from_long_urls(mine, docs):
    template = "/".join(f"step{i}" for i in range(14))
    # The pair and triple reach minimum support only if long and short URLs are counted together.
    url_specs = [
        (f"{path}/{template}", True, 3) for path in ("free/cash", "win/big/now")
    ]
    url_specs += [(path, True, 3) for path in ("free/cash", "win/big/now")]
    url_specs += [
        (path, False, 20) for path in ("free", "cash", "win/big", "big/now", "win/now")
    ]
    url_specs += [(template, False, 1)]
    labelled = [
        (f"http://example.com/{path}?{i}", blocked)
        for path, blocked, count in url_specs
        for i in range(count)
    ]
    rules_df = mine(labelled)
    actual = {
        tuple(row.tokens): (row.support, row.confidence) for row in rules_df.collect()
    }
    assert actual == brute_force_association_rules(labelled)
    assert {
        ("path:cash", "path:free"),
        ("path:big", "path:now", "path:win"),
    } <= actual.keys()
    classified_df = classify_urls(
        docs([(1, "http://example.net/cash/free")]), [], rules_df, **COLUMN_OPTIONS
    )
    assert rows_of(classified_df, "doc_id", "verdict") == [(1, "block")]


def test_applies_longest_matching_list_entry_to_edge_case_urls(mine, docs):
    urls = (
        """https://A.Example.ORG/es/1 http://example.org/es http://example.org/en/123?x
        http://example.org/EN/1 http://badexample.org/es/ http://org/ http://org http://borg/
        http://a.com/de/#/fr/ http://a.com?/de/ http://a.com:80/de/ x://É.com/fr/?u=http://b.org/
        example.org/es/ ://.org/ http:///es/""".split()
    )
    urls += [
        "",
        None,
        "http://a.com/de/\nb",
        "http://a\n.org/",
        f"http://a.net/{'x/' * 100_000}",
    ]
    classified_df = classify_urls(
        docs(list(enumerate(urls))), queries.URL_LIST, mine([]), **COLUMN_OPTIONS
    )
    assert rows_of(classified_df, "doc_id", "host", "path", "rule", "verdict") == [
        (i, host, path, rule, verdict or "allow")
        for i, (host, path, rule, verdict) in enumerate(map(list_verdict, urls))
    ]


def test_handles_edge_case_rows(mine, odd_docs, docs):
    rules_df = mine(list(generate_urls(100, seed=0)))
    classified_df = classify_urls(odd_docs, [], rules_df, **COLUMN_OPTIONS)
    assert rows_of(classified_df, "0", "host", "rule", "verdict") == [
        (0, "", None, "allow")
    ] * len(EDGE_CASE_ROWS)
    duplicates_df = docs(
        [(None, "http://bets.io"), (None, "http://bets.io"), (None, "http://wiki.io")]
    )
    verdicts = rows_of(
        classify_urls(duplicates_df, [], rules_df, **COLUMN_OPTIONS),
        "doc_id",
        "verdict",
    )
    assert verdicts == [(None, "allow"), (None, "block"), (None, "block")]
    assert (
        classify_urls(docs([]), queries.URL_LIST, rules_df, **COLUMN_OPTIONS).collect()
        == []
    )


def test_report_applies_url_list_before_mined_rules(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    db = register_tables(duckdb.connect(), data_dir)
    pages = db.sql("SELECT page_id, url FROM pages ORDER BY page_id").fetchall()
    verdicts = {url: list_verdict(url) for _, url in pages}
    labelled = [(url, v[3] == "block") for url, v in verdicts.items() if v[3]]
    rules = brute_force_association_rules(
        labelled, assured=queries.MIN_CONFIDENCE_LOWER_BOUND
    )
    assert rules
    matches_rule = {
        url: any(tokens(url).issuperset(rule) for rule in rules) for url in verdicts
    }
    report = rows_of(queries.url_verdicts(spark, data_dir))
    assert [row[:5] for row in report] == [
        (
            page_id,
            *verdicts[url][:3],
            verdicts[url][3] or ("block" if matches_rule[url] else "allow"),
        )
        for page_id, url in pages
    ]
