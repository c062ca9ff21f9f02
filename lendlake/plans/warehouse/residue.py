"""Audit of residual PII outside the source profile for customers who requested erasure."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import literal
from lendlake.operators.joins import lookup_join, prefilter
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

ERASURE_DEADLINE_DAYS = 30

# Only these columns uniquely identify a person. Phone numbers, emails and names can be shared.
IDENTIFIER_COLUMNS = ("internal_uuid", "emirates_id")


def _explode_identifiers(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each record into one row per non-empty identifier, lowercased and trimmed."""
    id_exprs = (
        f"concat({literal(f'{name}:')}, nullif(lower(trim({name})), ''))"
        for name in IDENTIFIER_COLUMNS
        if name in df.columns
    )
    return df.selectExpr(
        *columns, f"explode(array_compact(array({', '.join(id_exprs)}))) identifier"
    )


def erasure_residue_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    response_days: int = ERASURE_DEADLINE_DAYS,
) -> DataFrame:
    """Count records that still contain the requester's identifiers, per erasure request and table.

    Profile pseudonymisation does not cover these records, so the privacy officer must follow up.
    A request is ``overdue`` after ``response_days``. The output contains no national IDs.
    """
    lake = Lake(spark, input_dir, output_dir)
    due_profiles = lake.table("source_profiles").filter(
        f"erasure_requested_at <= {literal(as_of)}"
    )
    requests = materialize(
        _explode_identifiers(due_profiles, "internal_uuid", "erasure_requested_at")
    )
    tables = {
        "known_customers": (lake.table("known_customers"), "customer_key"),
        "identity_observations": (
            lake.table("identity_observations"),
            "observation_id",
        ),
        "profiles": (PROFILES.conformed(lake, "internal_uuid"), "internal_uuid"),
        "bureau_reports": (BUREAU.conformed(lake, *BUREAU.table.key), "struct(*)"),
    }
    identifier_dfs = (
        _explode_identifiers(
            df, f"{literal(name)} AS store", f"string({record_id}) AS record_id"
        )
        for name, (df, record_id) in tables.items()
    )
    records = prefilter(reduce(DataFrame.union, identifier_dfs), requests, "identifier")
    matched = (
        lookup_join(records, requests, ["identifier"], "inner")
        .drop("identifier")
        .distinct()
    )
    counts = matched.groupBy("internal_uuid", "store", "erasure_requested_at").count()
    cutoff = literal(as_of - timedelta(days=response_days))
    return counts.selectExpr(
        "* EXCEPT (count)",
        "count AS records",
        f"erasure_requested_at < {cutoff} AS overdue",
    )
