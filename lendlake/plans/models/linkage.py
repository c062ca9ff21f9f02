"""Probabilistic record linkage (Fellegi and Sunter, 1969) without enumerating all record pairs.

Customers are indexed by every subset of five blocking keys, and each entry stores a count and the
earliest customer. A lookup therefore returns only a few candidates per observation, even for common
names or phone numbers. Applying inclusion-exclusion to the same counts gives the number of pairs
with each agreement pattern, which is sufficient to estimate the weights. Candidates are then scored
on full field values, with each field classified as equal, close, different or missing.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import (
    exprs,
    labels_where,
    literal,
    literals,
    map_of,
    with_computed,
)
from lendlake.operators.joins import lookup_join
from lendlake.plans.identity.keys import match_keys, normalize
from lendlake.plans.identity.matching import earliest_customer_per_key
from lendlake.session import run_concurrently
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

_PHONE_DIGITS = "translate(phone_e164, '٠١٢٣٤٥٦٧٨٩+', '0123456789')"

# (full value, blocking key) expressions per field. Keys use partial values because a typo affects
# only one part of a name, and contact details often differ in country code or email domain.
FIELDS = {
    "given_name": ("substring_index(full_name_norm, ' ', 1)",) * 2,
    "family_name": (
        "regexp_extract(full_name_norm, ' (.+)')",
        "regexp_extract(full_name_norm, ' ([^ ]+)$')",
    ),
    "dob": ("string(dob)",) * 2,
    "phone": (_PHONE_DIGITS, f"right({_PHONE_DIGITS}, 9)"),
    "email": ("email_norm", "substring_index(email_norm, '@', 1)"),
}
NAME_FIELDS = ("given_name", "family_name")

# Interpolates a close match's weight between disagreement (0) and agreement (1) (Winkler, 1990).
CLOSE_CREDIT = 0.6
LINK_PROBABILITY = 0.95
REVIEW_PROBABILITY = 0.5
EM_ITERATIONS = 200

_BITS = range(len(FIELDS))


def _with_comparison_fields(df: DataFrame) -> DataFrame:
    """Add the array columns ``wholes`` (full values) and ``fields`` (blocking keys)."""
    full_values_expr, blocking_keys_expr = (
        f"array({', '.join(f'nullif({expr}, {literal("")})' for expr in field_exprs)})"
        for field_exprs in zip(*FIELDS.values(), strict=True)
    )
    return with_computed(df, wholes=full_values_expr, fields=blocking_keys_expr)


def _with_subset_keys(df: DataFrame) -> DataFrame:
    """Explode each row into a hashed ``lookup`` key per subset of its non-null blocking keys.

    ``present`` and ``subset`` are bitmasks of the non-null and selected keys, respectively.
    """
    present_mask_expr = " + ".join(
        f"IF(fields[{bit}] IS NULL, 0, {1 << bit})" for bit in _BITS
    )
    key_parts = ", ".join(
        f"IF(bit_get(subset, {bit}) = 1, concat(length(fields[{bit}]), ':', fields[{bit}]), '-')"
        for bit in _BITS
    )
    return (
        with_computed(df, present=present_mask_expr)
        .selectExpr("*", "explode(sequence(0, present)) AS subset")
        .filter("subset & present = subset")
        .selectExpr("*", f"unhex(md5(concat({key_parts}))) AS lookup")
    )


def learn_weights(
    agreement_counts: Mapping[tuple[int, int], int], initial_odds: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate the prior log odds of a match and per-field agreement and disagreement log weights.

    ``agreement_counts[present, subset]`` is the number of pairs that agree on at least ``subset``.
    Expectation-maximization (EM) estimates ``m`` and ``u``, each field's probability of agreement
    among matches and non-matches.
    """
    pattern_counts = dict(agreement_counts)
    for bit in (1 << i for i in _BITS):
        for present, subset in pattern_counts:
            if not subset & bit:
                pattern_counts[present, subset] -= pattern_counts.get(
                    (present, subset | bit), 0
                )
    masks = np.array(list(pattern_counts), int).reshape(-1, 2)
    is_compared, is_agreement = ((masks[:, [i]] >> np.array(_BITS)) & 1 for i in (0, 1))
    pair_counts = np.array(list(pattern_counts.values()), float)

    def estimate_agreement_rate(weights: np.ndarray, prior_rate: float) -> np.ndarray:
        return (weights @ is_agreement + prior_rate) / (weights @ is_compared + 1)

    prior = np.log(initial_odds)
    m = np.full(len(FIELDS), 0.9)
    u = estimate_agreement_rate(pair_counts, 0.01)
    for _ in range(EM_ITERATIONS):
        # Keep agreement weights non-negative, or the best candidate could be missed.
        m = np.maximum(m, u)
        agree_weights = np.log(m / u)
        disagree_weights = np.log((1 - m) / (1 - u))
        matches = pair_counts / (
            1
            + np.exp(
                -prior
                - is_agreement @ agree_weights
                - (is_compared - is_agreement) @ disagree_weights
            )
        )
        m = estimate_agreement_rate(matches, 0.9)
        u = estimate_agreement_rate(pair_counts - matches, 0.01)
        prior = np.log((matches.sum() + 0.5) / ((pair_counts - matches).sum() + 0.5))
    return float(prior), agree_weights, disagree_weights


def _subset_agreements(observations: DataFrame, customers: DataFrame) -> DataFrame:
    """Count matching customers and find the earliest for each subset of each distinct ``fields``."""
    index_aggs = exprs(
        "count(*) AS holders", "min(struct(created_at, customer_key)) AS first"
    )
    blocking_index = (
        _with_subset_keys(customers)
        .groupBy(*exprs("lookup", "present AS known"))
        .agg(*index_aggs)
    )
    probe_keys = _with_subset_keys(observations.select("fields").distinct())
    # Force a sort-merge join: Spark's size estimates ignore explode, so it could broadcast the index.
    matched_df = lookup_join(
        probe_keys, blocking_index.hint("merge"), ["lookup"], "inner"
    )
    return matched_df.selectExpr(
        "fields", "present & known AS present", "subset", "holders", "first"
    )


def _fit(agreements: DataFrame) -> tuple[float, str]:
    """Fit the model and return the prior log odds and SQL mapping ``levels`` to a log weight."""
    # At most 3 ** len(FIELDS) rows: each field is missing, excluded from the subset or included.
    patterns = (
        agreements.groupBy("present", "subset")
        .agg(
            *exprs(
                "sum(CAST(holders AS decimal(28,0))) AS pairs", "max(holders) AS most"
            )
        )
        .collect()
    )
    max_block_size = max((row.most for row in patterns), default=1)
    prior, agree_weights, disagree_weights = learn_weights(
        {(row.present, row.subset): int(row.pairs) for row in sorted(patterns)},
        0.5 / max_block_size,
    )
    weights = {
        "equal": agree_weights,
        "close": disagree_weights + CLOSE_CREDIT * (agree_weights - disagree_weights),
        "other": disagree_weights,
    }
    weights_by_field = (
        {level: float(values[bit]) for level, values in weights.items()}
        for bit in _BITS
    )
    return prior, " + ".join(
        f"coalesce({map_of(weights_by_level, 'string, double')}[levels[{bit}]], 0)"
        for bit, weights_by_level in enumerate(weights_by_field)
    )


def _is_typo(a: str, b: str) -> str:
    """Return a SQL predicate for strings that differ by at most one edit or one transposition."""
    is_anagram = f"sort_array(split({a}, '')) = sort_array(split({b}, ''))"
    return f"(levenshtein({a}, {b}, 1) >= 0 OR levenshtein({a}, {b}, 2) = 2 AND {is_anagram})"


def _comparison_level(field_index: int, name: str) -> str:
    observed_value = f"wholes[{field_index}]"
    customer_value = f"customer.wholes[{field_index}]"
    close_conditions = [f"fields[{field_index}] = customer.fields[{field_index}]"]
    # Only names are fuzzy matched: near matches on numbers and dates are too common to be useful.
    if name in NAME_FIELDS:
        full_names = (
            f"concat_ws(' ', {side}[0], {side}[1])"
            for side in ("wholes", "customer.wholes")
        )
        close_conditions += [
            _is_typo(observed_value, customer_value),
            _is_typo(*full_names),
        ]
    return f"""CASE WHEN {observed_value} IS NULL OR {customer_value} IS NULL THEN 'missing'
                    WHEN {observed_value} = {customer_value} THEN 'equal'
                    WHEN {" OR ".join(close_conditions)} THEN 'close' ELSE 'other' END"""


def _best_candidates(
    unmatched_df: DataFrame, customers: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Return the highest-scoring candidate and its match probability per distinct ``wholes``."""
    prior, weight_expr = _fit(agreements)
    candidate_groups = agreements.filter("subset > 0").groupBy(
        *exprs("fields", "first.customer_key")
    )
    distinct_observations = unmatched_df.select("fields", "wholes").distinct()
    candidate_pairs = lookup_join(
        distinct_observations,
        candidate_groups.agg(*exprs("min(holders) holders")),
        ["fields"],
        "inner",
    )
    customer_lookup = customers.selectExpr(
        "customer_key", "struct(fields, wholes, emirates_id) AS customer"
    )
    levels_expr = (
        f"array({', '.join(_comparison_level(*field) for field in enumerate(FIELDS))})"
    )
    compared_df = with_computed(
        lookup_join(candidate_pairs, customer_lookup, ["customer_key"]),
        levels=levels_expr,
    )
    ranking_expr = "struct(weight, customer_key, holders, levels, customer.emirates_id)"
    best_matches = (
        with_computed(compared_df, weight=weight_expr)
        .groupBy("wholes")
        .agg(
            *exprs(
                f"max({ranking_expr}) AS best", "sum(holders * exp(weight)) AS evidence"
            )
        )
    )
    probability_expr = (
        f"round(exp(best.weight) / (evidence + exp(-{literal(prior)})), 6)"
    )
    return best_matches.selectExpr(
        "wholes", "best", f"{probability_expr} AS match_probability"
    )


def identity_probabilistic_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most likely customer for each observation that has no deterministic match.

    Returns one row per such observation that agrees with a customer on at least one field. The
    probability is normalized across candidates, and ``rivals`` counts other customers sharing the
    best candidate's keys. An automatic link also requires two independent signals (the name fields
    count as one) and no conflicting national ID, given name or family name, since a conflict would
    indicate a relative or an unrelated person.
    """
    lake = Lake(spark, input_dir)
    customers = _with_comparison_fields(lake.table("known_customers"))
    observations = materialize(
        _with_comparison_fields(
            normalize(lake.table("identity_observations"))
        ).selectExpr(
            "observation_id",
            "emirates_id",
            "fields",
            "wholes",
            f"{match_keys()} AS keys",
        )
    )
    observation_keys = observations.selectExpr("observation_id", "explode(keys) AS key")
    matched_df = lookup_join(
        observation_keys,
        earliest_customer_per_key(lake.table("known_customers")),
        ["key"],
        "left_semi",
    )
    unmatched_df, agreements = run_concurrently(
        spark,
        partial(
            materialize, observations.join(matched_df, "observation_id", "left_anti")
        ),
        partial(materialize, _subset_agreements(observations, customers)),
    )

    def list_fields_by_level(*levels: str) -> str:
        conditions = (f"best.levels[{bit}] IN ({literals(levels)})" for bit in _BITS)
        return labels_where(dict(zip(FIELDS, conditions, strict=True)))

    best_matches = _best_candidates(unmatched_df, customers, agreements)
    scored_df = lookup_join(unmatched_df, best_matches, ["wholes"], "inner").selectExpr(
        "observation_id",
        "best.customer_key",
        f"{list_fields_by_level('equal', 'close')} AS agreed_fields",
        f"{list_fields_by_level('other')} AS differing_fields",
        "round(best.weight / ln(2), 6) AS match_weight",
        "match_probability",
        "best.holders - 1 AS rivals",
        "(emirates_id != best.emirates_id) IS TRUE AS national_id_conflict",
    )
    signal_count_expr = "size(array_distinct(transform(agreed_fields, f -> substring_index(f, '_', -1))))"
    has_name_conflict = (
        f"arrays_overlap(differing_fields, array({literals(NAME_FIELDS)}))"
    )
    return scored_df.selectExpr(
        "*",
        f"""CASE WHEN match_probability >= {LINK_PROBABILITY} AND {signal_count_expr} > 1
                      AND NOT national_id_conflict AND NOT {has_name_conflict} THEN 'link'
                 WHEN match_probability * (rivals + 1) >= {REVIEW_PROBABILITY} THEN 'review'
                 ELSE 'no_link' END AS action""",
    )
