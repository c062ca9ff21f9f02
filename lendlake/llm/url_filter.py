"""Allow or block pages by URL, using a curated list first and then rules mined from labelled URLs.

A mined rule is a set of URL tokens that implies "block". FP-growth finds the frequent itemsets
among blocked URLs. These are then counted over all labelled URLs, and pruned if their confidence is
too low or no higher than that of a subset. Rules are matched through an inverted index keyed on
each rule's rarest token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from lendlake.functions.proportions import wilson_interval
from lendlake.functions.sql import exprs
from lendlake.llm.corpus import Corpus, broadcast_if_small, text_or_empty
from lendlake.sources.folders import materialize, create_small_df

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_SCHEMA = "rarest string, tokens array<string>, support bigint, confidence double"


@dataclass(frozen=True)
class UrlListEntry:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host, the path and the query. All are empty without ``://``."""
    host, path, query = (
        regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
        "query": query,
    }


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphanumeric tokens, prefixed with their URL part, e.g. ``path:es``."""

    def tokenize_part(name: str, part: Column) -> Column:
        tokens = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{name}:"), token))

    return array_distinct(
        concat(*(tokenize_part(*part) for part in parse_url_parts(url).items()))
    )


def match_list_entry(url: Column, entries: Sequence[UrlListEntry]) -> Column:
    """Return ``(rule, verdict)`` for the longest matching entry, or null. Block wins ties."""

    def find_longest_match(parts: Column) -> Column:
        def matches(entry: Column) -> Column:
            return parts["host"].endswith(entry["host"]) & parts["path"].startswith(
                entry["path"]
            )

        return get(F.filter(lookup_table, matches), 0).dropFields("host", "path")

    sorted_entries = sorted(
        entries,
        key=lambda entry: (-len(entry.name), entry.verdict != BLOCK, entry.name),
    )
    rows = [
        (entry.name, entry.verdict, f".{entry.host}", entry.path)
        for entry in sorted_entries
    ]
    columns = (
        lit([row[field] for row in rows]).cast("array<string>") for field in range(4)
    )
    lookup_table = arrays_zip(*columns).cast(
        "array<struct<rule: string, verdict: string, host: string, path: string>>"
    )
    parts = parse_url_parts(url)
    match_key = struct(
        concat(lit("."), parts["host"]).alias("host"), parts["path"].alias("path")
    )
    # Wrap the parts in a one-element array so the URL is parsed once, not once per entry.
    return transform(array(match_key), find_longest_match)[0]


def mine_block_rules(
    labelled_urls: DataFrame,
    *,
    url_column: str = "url",
    label_column: str = "blocked",
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.95,
    min_assured: float = 0.0,
    max_rule_tokens: int = 3,
    max_basket_tokens: int = 12,
) -> DataFrame:
    """Mine block rules as an inverted index of ``(rarest, tokens, support, confidence)``.

    The blocked URLs that match a rule must number at least ``min_count`` and make up at least
    ``min_support`` of all labelled URLs. The lower bound of the 95% Wilson interval for its
    confidence must reach ``min_assured``, which prunes rules based on a few chance matches.

    URLs are deduplicated per label, and null labels are ignored. The result is empty if there are
    too few blocked URLs.

    FP-growth enumerates every subset of a frequent basket, so URLs with more than
    ``max_basket_tokens`` frequent tokens use an Apriori-style level-wise search instead. Both
    methods produce the same rules.
    """
    urls = labelled_urls.select(
        text_or_empty(url_column), col(label_column).cast("boolean")
    )
    urls = urls.toDF("url", "blocked").filter("blocked IS NOT NULL").distinct()
    baskets = materialize(urls.withColumn("basket", tokenize_url(col("url"))))
    total_count, blocked_count = baskets.agg(
        *exprs("count(*)", "count_if(blocked)")
    ).first()
    support_threshold = max(min_count, ceil(min_support * total_count), 1)
    if blocked_count < support_threshold:
        return create_small_df(labelled_urls.sparkSession, [], _RULE_SCHEMA)

    occurrences = baskets.selectExpr(
        "xxhash64(url) AS url", "blocked", "explode(basket) AS token"
    )
    counts = occurrences.groupBy("token").agg(
        *exprs("count_if(blocked) support", "count(*) urls")
    )
    frequent_tokens = broadcast_if_small(
        materialize(counts.filter(f"support >= {support_threshold}"))
    )
    blocked_baskets = (
        occurrences.filter("blocked").join(frequent_tokens, "token").groupBy("url")
    )
    items = materialize(blocked_baskets.agg(collect_set("token").alias("items")))
    is_short = size("items") <= max_basket_tokens
    short_baskets = items.filter(is_short)
    long_baskets = items.filter(~is_short).selectExpr("sort_array(items) AS basket")

    itemset_dfs = [frequent_tokens.selectExpr("array(token) AS tokens")]
    if (short_count := short_baskets.count()) >= support_threshold:
        fp_itemsets = (
            FPGrowth(minSupport=(support_threshold - 0.5) / short_count)
            .fit(short_baskets)
            .freqItemsets
        )
        itemset_dfs.append(fp_itemsets.selectExpr("sort_array(items) AS tokens"))
    if not long_baskets.isEmpty():
        itemset_dfs += _mine_frequent_itemsets(
            long_baskets.distinct(),
            baskets,
            frequent_tokens,
            support_threshold,
            max_rule_tokens,
        )
    itemsets = reduce(DataFrame.union, itemset_dfs).filter(
        f"size(tokens) <= {max_rule_tokens}"
    )
    lower_bound, _ = wilson_interval("support", "urls")
    candidates = _count_support(itemsets, baskets, frequent_tokens).filter(
        expr(lower_bound) >= min_assured
    )
    candidates = candidates.selectExpr(
        "rarest", "tokens", "support", "support / urls AS confidence"
    )
    return _drop_redundant_rules(
        materialize(candidates.filter(col("confidence") >= min_confidence))
    )


def _mine_frequent_itemsets(
    long_baskets: DataFrame,
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    support_threshold: int,
    max_tokens: int,
) -> Iterator[DataFrame]:
    """Yield itemsets of size 2, 3, etc. from ``long_baskets`` that are frequent in ``baskets``.

    An itemset is not extended if it matches only blocked URLs, and is dropped if its last token
    excludes no URLs. Any rule that extends such an itemset is no more confident than one of its
    own subsets.
    """
    itemsets = frequent_tokens.selectExpr(
        "token AS rarest", "array(token) AS tokens", "support", "urls"
    )
    for _ in range(max_tokens - 1):
        prefixes = _match_rules(
            long_baskets, materialize(itemsets.filter("support < urls"))
        )
        next_token_expr = (
            "explode(filter(basket, token -> token > array_max(tokens))) AS token"
        )
        candidates = prefixes.selectExpr("tokens", "urls AS part_urls", next_token_expr)
        candidates = candidates.selectExpr(
            "array_append(tokens, token) AS tokens", "part_urls"
        ).distinct()
        counts = _count_support(candidates, baskets, frequent_tokens)
        itemsets = materialize(
            counts.filter(f"support >= {support_threshold} AND urls < part_urls")
        )
        yield itemsets.select("tokens")


def _count_support(
    itemsets: DataFrame, baskets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return each distinct itemset with its ``rarest`` token and ``support`` and ``urls`` counts."""
    postings = itemsets.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    rarest_token = expr("min(struct(urls, token)).token AS rarest")
    index = materialize(postings.groupBy(*itemsets.columns).agg(rarest_token))
    matched = _match_rules(baskets, index).groupBy(*index.columns)
    return matched.agg(*exprs("count_if(blocked) support", "count(*) urls"))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of its ``basket``."""
    probes = baskets.withColumn("rarest", explode_outer("basket"))
    candidates = probes.join(broadcast_if_small(rules), "rarest")
    return candidates.filter("size(array_except(tokens, basket)) = 0")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    supersets = rules.selectExpr("tokens AS basket", "confidence AS whole_confidence")
    redundant = _match_rules(supersets, rules).filter(
        "tokens != basket AND confidence >= whole_confidence"
    )
    return materialize(
        rules.join(redundant.selectExpr("basket AS tokens"), "tokens", "left_anti")
    )


def classify_urls(
    pages: DataFrame,
    entries: Sequence[UrlListEntry],
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    ``rule`` names the matching list entry, whose verdict takes precedence. Unlisted URLs are
    blocked if a mined rule matches. ``mined_rule`` holds the tokens of the highest-confidence
    match, with ties broken by support. A null URL, or one without ``://``, has an empty host and
    path and is allowed. URLs are never truncated. IDs may be null, duplicate rows get the same
    verdict, and empty input produces empty output.
    """
    corpus = Corpus(pages, id_column, url_column)
    entry = match_list_entry(corpus.text, entries)
    parts = parse_url_parts(corpus.text)
    unlisted_urls = corpus.texts().filter(
        match_list_entry(col("text"), entries).isNull()
    )
    baskets = unlisted_urls.select("key", tokenize_url(col("text")).alias("basket"))
    best_rule = expr("max(struct(confidence, support, tokens)) AS best")
    return corpus.annotated(
        _match_rules(baskets, rules).groupBy("key").agg(best_rule),
        lambda match: {
            "host": parts["host"],
            "path": parts["path"],
            "rule": entry["rule"],
            "verdict": coalesce(
                entry["verdict"], when(match.isNull(), ALLOW).otherwise(BLOCK)
            ),
            "mined_rule": match["best"]["tokens"],
            "confidence": match["best"]["confidence"],
        },
    )
