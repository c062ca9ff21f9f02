"""Identity observations, their normalised identifiers and their match keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.identifiers import (
    normalize_email,
    normalize_phone,
    with_normalized_name,
)
from lendlake.functions.sql import with_computed
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.session import run_concurrently
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

IDENTIFIERS = (
    "emirates_id",
    "internal_uuid",
    "phone_e164",
    "email_norm",
    "full_name_norm",
    "dob",
)

OBSERVATIONS = TableSpec("silver/observations", key=("source", "source_record_id"))
UNIDENTIFIED_RECORDS = TableSpec(
    "quarantine/feed_records", key=("source", "source_record_id")
)


@dataclass(frozen=True)
class MatchRule:
    """An exact-match rule: two records are the same person if all ``columns`` are equal."""

    name: str
    signal: str
    columns: tuple[str, ...]
    confidence: float


# In priority order. Name and date of birth are not unique, so the last rule is not a strong signal.
MATCH_RULES = (
    MatchRule("emirates_id_exact", "emirates_id", ("emirates_id",), 1.0),
    MatchRule("internal_uuid_exact", "internal_uuid", ("internal_uuid",), 1.0),
    MatchRule("phone_email_exact", "phone_email", ("phone_e164", "email_norm"), 0.85),
    MatchRule("name_dob_exact_norm", "name_dob", ("full_name_norm", "dob"), 0.65),
)
STRONG_RULES = MATCH_RULES[:3]


def normalize(observations: DataFrame) -> DataFrame:
    """Replace raw identifiers with normalised values and add ``has_identifier``.

    An email or date of birth alone does not count as an identifier.
    """
    normalized = with_computed(
        with_normalized_name(observations),
        phone_e164=normalize_phone("phone"),
        email_norm=normalize_email("email"),
    )
    return normalized.selectExpr(
        "* EXCEPT (emirates_id, internal_uuid, phone, email, full_name)",
        "nullif(emirates_id, '') AS emirates_id",
        "lower(nullif(internal_uuid, '')) AS internal_uuid",
    ).selectExpr(
        "*",
        """coalesce(emirates_id, internal_uuid, phone_e164, full_name_norm) IS NOT NULL
           AS has_identifier""",
    )


def match_keys(rules: Sequence[MatchRule] = MATCH_RULES) -> str:
    """Return SQL for an array with one match key per rule whose columns are all populated.

    Keys are prefixed with the rule's rank, so all rules can share one join and sort by priority.
    Values are length-prefixed to prevent key collisions.
    """
    keys = []
    for rule in rules:
        string_exprs = [f"string({column})" for column in rule.columns]
        parts = ", ".join(
            f"':', nullif(length({expr}), 0), ':', {expr}" for expr in string_exprs
        )
        keys.append(f"concat('{MATCH_RULES.index(rule)}', {parts})")
    return f"array_compact(array({', '.join(keys)}))"


def rule_rank(key: str) -> str:
    """Return SQL for the index in ``MATCH_RULES`` of the rule that produced a match key."""
    return f"int(left({key}, 1))"


def identity_keys_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise the names, phones and emails of observations and flag those with no identifier."""
    observations = normalize(Lake(spark, input_dir).table("identity_observations"))
    return observations.selectExpr("observation_id", *IDENTIFIERS, "has_identifier")


def feed_observations(lake: Lake) -> DataFrame:
    """Return one normalised observation per conformed row, with its feed's identifiers."""
    contact_columns = ("phone_e164 AS phone", "email_norm AS email")
    feed_dfs = [
        BUREAU.conformed(lake, "emirates_id", "bureau_batch_id").selectExpr(
            "'aecb' AS source",
            "concat(emirates_id, '|', bureau_batch_id) AS source_record_id",
            "emirates_id",
        ),
        FRAUD.conformed(lake, "decision_id", "phone_e164", "email_norm").selectExpr(
            "'fraud' AS source", "decision_id AS source_record_id", *contact_columns
        ),
        SCREENINGS.conformed(lake, "aml_event_id", "full_name", "dob").selectExpr(
            "'aml' AS source", "aml_event_id AS source_record_id", "full_name", "dob"
        ),
        PROFILES.conformed(lake).selectExpr(
            "'internal' AS source",
            "internal_uuid AS source_record_id",
            "emirates_id",
            "internal_uuid",
            *contact_columns,
            "full_name",
            "dob",
        ),
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return normalize(reduce(union, feed_dfs))


def identity_observations_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the four conformed feeds into one table of identity observations.

    Existing records are not updated. Records without an identifier are quarantined.
    """
    lake = Lake(spark, input_dir, output_dir)
    observations = materialize(feed_observations(lake))
    columns = ("source", "source_record_id", *IDENTIFIERS)
    identified = observations.filter("has_identifier").selectExpr(*columns)
    unidentified = observations.filter("NOT has_identifier").selectExpr(*columns)
    run_concurrently(
        spark,
        partial(lake.stored(OBSERVATIONS).insert_absent, identified),
        partial(lake.stored(UNIDENTIFIED_RECORDS).insert_absent, unidentified),
    )
    return lake.stored(OBSERVATIONS).read()
