"""Loan outcome reports: audit trail, signal back-testing and vintage curves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import REPORTING_DATE
from lendlake.functions.sql import exprs, literal, struct_of
from lendlake.functions.times import month_index, month_of
from lendlake.operators.joins import lookup_join
from lendlake.plans.decisions.evidence import (
    SNAPSHOT_ORDER,
    all_snapshots,
    signals_at_approval,
)
from lendlake.plans.provisions.expected_loss import provisions_on
from lendlake.plans.provisions.staging import DEFAULT_DAYS
from lendlake.sources.lake import Lake


def with_default_date(accounts: DataFrame, exposures: DataFrame) -> DataFrame:
    """Add ``default_date``: the first date the account was at least 90 days past due, or null."""
    defaults = (
        exposures.filter(f"days_past_due >= {DEFAULT_DAYS}")
        .groupBy("account_id")
        .agg(expr("min(as_of_date) AS default_date"))
    )
    return accounts.join(defaults, "account_id", "left")


def approvals_with_outcome(lake: Lake, *signal_names: str) -> DataFrame:
    """Return accounts that have a snapshot, with approval-time signals and a ``defaulted`` flag."""
    accounts = with_default_date(lake.table("credit_accounts"), lake.table("exposures"))
    signals = signals_at_approval(all_snapshots(lake), *signal_names)
    return lookup_join(accounts, signals, ["decision_id"], "inner").selectExpr(
        "*", "status = 'written_off' OR default_date IS NOT NULL AS defaulted"
    )


def ecl_audit_thread(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Build an audit trail linking each account to its application, snapshot and provision.

    ``broken_at`` names the first missing link.
    """
    lake = Lake(spark, input_dir, output_dir)
    decisions = lake.table("decisions").select(
        "decision_id", "requested_at", "policy_code"
    )
    first_snapshot = f"min({struct_of([*SNAPSHOT_ORDER, 'sha256_hex'])}) AS original"
    evidence = (
        all_snapshots(lake)
        .groupBy("decision_id")
        .agg(*exprs(first_snapshot, "count(*) AS n"))
    )
    provisions = provisions_on(lake, reporting_date).select(
        "account_id", "stage", "ecl_amount"
    )
    accounts = lake.table("credit_accounts").join(provisions, "account_id", "left")
    applications = decisions.join(evidence, "decision_id", "full")
    return lookup_join(accounts, applications, ["decision_id"]).selectExpr(
        "account_id",
        "decision_id",
        "requested_at",
        "policy_code",
        "original.snapshot_id",
        "original.sha256_hex AS snapshot_sha256",
        "coalesce(n, 0) AS snapshots",
        "stage",
        "ecl_amount",
        """CASE WHEN requested_at IS NULL THEN 'decision' WHEN original IS NULL THEN 'snapshot'
                WHEN ecl_amount IS NULL THEN 'provision' END AS broken_at""",
    )


def score_band_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Aggregate default rates and provisions by bureau score and fraud risk band at approval."""
    lake = Lake(spark, input_dir, output_dir)
    provisions = provisions_on(lake, reporting_date).select("account_id", "ecl_amount")
    bands = exprs(
        """IF(bureau_score BETWEEN 0 AND 1000, string(floor(bureau_score) div 100 * 100), 'none')
           AS bureau_band""",
        "coalesce(risk_band, 'none') AS risk_band",
    )
    approvals = approvals_with_outcome(lake, "bureau_score", "risk_band")
    accounts = approvals.join(provisions, "account_id", "left")
    return accounts.groupBy(*bands).agg(
        *exprs(
            "count(*) AS accounts",
            "count_if(defaulted) AS defaulted",
            "count_if(defaulted) / count(*) AS default_rate",
            "coalesce(sum(ecl_amount), 0) AS ecl_total",
        )
    )


def vintage_default_curves(
    spark: SparkSession, input_dir: str, *, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Calculate cumulative default rates by origination month and months on book.

    A defaulted account is still counted after it cures, so each curve is non-decreasing.
    """
    lake = Lake(spark, input_dir)

    def months_on_book(date_expr: str) -> str:
        return f"{month_index(date_expr)} - {month_index('origination_date')}"

    counts_by_age = (
        with_default_date(lake.table("credit_accounts"), lake.table("exposures"))
        .groupBy(
            *exprs(
                f"{month_of('origination_date')} AS cohort",
                f"{months_on_book(literal(reporting_date))} AS cohort_age",
                f"{months_on_book('default_date')} AS age",
            )
        )
        .count()
    )
    # The collected lists are small: each cohort is pre-aggregated to one count per month on book.
    cohorts = (
        counts_by_age.filter("cohort_age >= 0")
        .groupBy("cohort", "cohort_age")
        .agg(
            *exprs("sum(count) AS accounts", "collect_list(struct(age, count)) AS ages")
        )
    )
    cumulative_defaults = (
        "aggregate(ages, 0L, (n, a) -> n + IF(a.age <= months_on_book, a.count, 0))"
    )
    return cohorts.selectExpr(
        "*", "explode(sequence(0, cohort_age)) AS months_on_book"
    ).selectExpr(
        "cohort",
        "months_on_book",
        "accounts",
        f"{cumulative_defaults} AS defaulted",
        f"{cumulative_defaults} / accounts AS default_rate",
    )
