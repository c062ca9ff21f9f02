"""PII erasure for deletion requests, preserving the audit trail of past decisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.defaults import AS_OF
from lendlake.functions.hashing import hmac_sha256
from lendlake.functions.sql import literal, struct_of
from lendlake.plans.decisions.evidence import all_snapshots
from lendlake.plans.ingest.profiles import ATTRIBUTES
from lendlake.session import ERASURE_SALT_SETTING, get_secret
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

PSEUDONYMISED_COLUMNS = ("full_name", "phone_e164", "email_norm", "emirates_id")
PERSONAL_COLUMNS = (*PSEUDONYMISED_COLUMNS, "dob")
ERASED_PROFILES = TableSpec("privacy/profiles")


def pseudonymise(profiles: DataFrame, as_of: datetime, salt: str) -> DataFrame:
    """Add an ``erased`` flag; where erasure is due, null out ``dob`` and HMAC the other PII.

    Pseudonyms are deterministic, so counts and joins on them still work.
    """
    mask_exprs = {
        column: hmac_sha256(f"concat({literal(column + ':')}, {column})", salt)
        for column in PSEUDONYMISED_COLUMNS
    } | {"dob": "NULL"}
    flagged = profiles.selectExpr(
        "*", f"(erasure_requested_at <= {literal(as_of)}) IS TRUE AS erased"
    )
    return flagged.selectExpr(
        *(
            (
                f"IF(erased, {mask_exprs[column]}, {column}) AS {column}"
                if column in mask_exprs
                else column
            )
            for column in flagged.columns
        )
    )


def read_current_profiles(lake: Lake) -> DataFrame:
    """Read the stored profiles, filling in PII from the source table for those not erased."""
    stored = lake.stored(ERASED_PROFILES).read()
    source_pii = lake.table("source_profiles").selectExpr(
        "internal_uuid", f"{struct_of(PERSONAL_COLUMNS)} AS live"
    )
    return _replace_pii_unless_erased(
        stored.join(source_pii, "internal_uuid", "left"), "live.{}"
    ).drop("live")


def _replace_pii_unless_erased(profiles: DataFrame, template: str) -> DataFrame:
    """Replace PII in non-erased profiles with the SQL ``template``, formatted per column name."""
    pii_exprs = {
        name: f"IF(erased, {name}, {template.format(name)})"
        for name in PERSONAL_COLUMNS
    }
    return profiles.withColumns(
        {name: F.expr(expr) for name, expr in pii_exprs.items()}
    )


def profile_erasure(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    salt: str | None = None,
) -> DataFrame:
    """Pseudonymise profiles with an erasure request and count their retained snapshots.

    Already erased profiles are left unchanged, so pseudonyms are never rehashed. The table never
    stores plaintext PII, so a later request leaves none behind in older data files or their
    backups. Read it through :func:`read_current_profiles`.
    """
    lake = Lake(spark, input_dir, output_dir)
    table = lake.stored(ERASED_PROFILES)
    salt = salt or get_secret(spark, ERASURE_SALT_SETTING)
    profiles = pseudonymise(lake.table("source_profiles"), as_of, salt)
    if table.exists():
        already_erased = table.read().filter("erased")
        profiles = profiles.join(
            already_erased, "internal_uuid", "left_anti"
        ).unionByName(already_erased.join(profiles, "internal_uuid", "left_semi"))
    table.replace(_replace_pii_unless_erased(profiles, "NULL"))

    counts_by_customer = all_snapshots(lake).groupBy("customer_key").count()
    counts_by_profile = (
        lake.table("known_customers")
        .join(counts_by_customer, "customer_key")
        .groupBy("internal_uuid")
        .agg(F.expr("sum(count) AS snapshots"))
    )
    return (
        read_current_profiles(lake)
        .join(counts_by_profile, "internal_uuid", "left")
        .selectExpr(
            "internal_uuid",
            *ATTRIBUTES,
            "erased",
            "IF(erased, coalesce(snapshots, 0), NULL) AS snapshots_kept",
        )
    )
