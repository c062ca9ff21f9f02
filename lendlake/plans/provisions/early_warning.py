"""Early warning indicators of a significant increase in credit risk before 30 days past due."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import REPORTING_DATE
from lendlake.functions.sql import (
    exprs,
    labels_where,
    literal,
    struct_of,
    with_computed,
)
from lendlake.functions.times import start_of_day
from lendlake.operators.joins import lookup_join
from lendlake.plans.decisions.evidence import (
    SNAPSHOT_ORDER,
    VALID_BUREAU_SCORE,
    all_snapshots,
    signals_at_approval,
    with_signals,
)
from lendlake.plans.provisions.parameters import with_pd
from lendlake.plans.provisions.staging import (
    STAGE_2_DAYS,
    segment_on,
    stage_on,
    staged_accounts,
)
from lendlake.sources.lake import Lake

LOOKBACK_MONTHS = 6

WARNING_INDICATORS = {
    "pd_doubled": "pd_ratio >= 2",
    "bureau_score_fell": "bureau_score_change <= -50",
    "recently_in_arrears": f"worst_days_past_due >= {STAGE_2_DAYS}",
    "often_slightly_late": "times_slightly_late >= 2",
    "line_nearly_drawn": "utilisation >= 0.9 AND utilisation - usual_utilisation >= 0.2",
}

# This indicator alone, or any two together, counts as a significant increase in credit risk.
DECISIVE_INDICATOR = "pd_doubled"


def _recent_account_behaviour(exposures: DataFrame, date_expr: str) -> DataFrame:
    """Aggregate each account's arrears and utilisation on a date and over the lookback window."""
    utilisation = "double(try_divide(outstanding_principal, outstanding_principal + undrawn_commitment))"
    recent_exposures = exposures.filter(
        f"as_of_date > add_months({date_expr}, -{LOOKBACK_MONTHS}) AND as_of_date <= {date_expr}"
    )
    return recent_exposures.groupBy("account_id").agg(
        *exprs(
            f"max(days_past_due) FILTER (WHERE as_of_date = {date_expr}) AS days_past_due",
            f"max(undrawn_commitment) FILTER (WHERE as_of_date = {date_expr}) AS undrawn_commitment",
            f"max({utilisation}) FILTER (WHERE as_of_date = {date_expr}) AS utilisation",
            f"avg({utilisation}) FILTER (WHERE as_of_date < {date_expr}) AS usual_utilisation",
            "max(days_past_due) AS worst_days_past_due",
            f"count_if(days_past_due BETWEEN 1 AND {STAGE_2_DAYS - 1}) AS times_slightly_late",
        )
    )


def _with_pd_ratio(accounts: DataFrame, lake: Lake, date_expr: str) -> DataFrame:
    """Add ``pd_ratio``: the current 12-month PD divided by the 12-month PD at origination."""
    for name, as_of in (("pd_then", "origination_date"), ("pd_now", date_expr)):
        positions = accounts.selectExpr(
            "*",
            f"{as_of} AS as_of_date",
            "'S1' AS stage",
            f"{segment_on(as_of)} AS segment_id",
        )
        accounts = with_pd(positions, name, lake.catalogue).drop(
            "as_of_date", "stage", "segment_id"
        )
    ratio = "double(try_divide(pd_now.pd_value, pd_then.pd_value))"
    return accounts.selectExpr("*", f"{ratio} AS pd_ratio")


def _with_score_change(
    accounts: DataFrame, lake: Lake, reporting_date: date
) -> DataFrame:
    """Add ``bureau_score_change``: the customer's latest valid score minus that at approval."""
    cutoff = literal(start_of_day(reporting_date + timedelta(days=1)))
    snapshots = all_snapshots(lake).filter(f"snapshot_ts < {cutoff}")
    approval_scores = signals_at_approval(snapshots, "bureau_score").selectExpr(
        "decision_id", f"{VALID_BUREAU_SCORE} AS score_then"
    )
    latest_scores = (
        with_signals(snapshots)
        .filter(f"{VALID_BUREAU_SCORE} IS NOT NULL")
        .groupBy("customer_key")
        .agg(expr(f"max_by(bureau_score, {struct_of(SNAPSHOT_ORDER)}) AS score_now"))
    )
    with_approval_score = lookup_join(accounts, approval_scores, ["decision_id"])
    with_scores = lookup_join(with_approval_score, latest_scores, ["customer_key"])
    return with_scores.selectExpr("*", "score_now - score_then AS bureau_score_change")


def early_warning_limit_actions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Flag active accounts with early warnings and propose a stage and limit action for each.

    Returns one row per account under 30 days past due that triggers any of ``WARNING_INDICATORS``.
    For a significant increase in credit risk, the proposal is at least stage 2 and a freeze of the
    undrawn limit; for a single non-decisive indicator, it is to halve that limit. Data after the
    reporting date is ignored, and the proposals are not applied.
    """
    lake = Lake(spark, input_dir, output_dir)
    return accounts_with_warnings(lake, staged_accounts(lake), reporting_date)


def accounts_with_warnings(
    lake: Lake, accounts: DataFrame, reporting_date: date
) -> DataFrame:
    """Return the accounts that trigger a warning indicator on a date, with proposed actions."""
    date_expr = literal(reporting_date)
    behaviour = _recent_account_behaviour(lake.table("exposures"), date_expr)
    performing = (
        accounts.join(behaviour, "account_id")
        .filter(f"status = 'active' AND days_past_due < {STAGE_2_DAYS}")
        .selectExpr("*", f"{stage_on(date_expr)} AS current_stage")
    )
    metrics = _with_score_change(
        _with_pd_ratio(performing, lake, date_expr), lake, reporting_date
    )
    flagged = with_computed(metrics, signs=labels_where(WARNING_INDICATORS)).filter(
        "size(signs) > 0"
    )
    is_sicr = (
        f"(size(signs) > 1 OR array_contains(signs, {literal(DECISIVE_INDICATOR)}))"
    )
    return flagged.selectExpr(
        "account_id",
        "signs",
        "pd_ratio",
        "bureau_score_change",
        "utilisation",
        "days_past_due",
        f"{is_sicr} AS significant_increase",
        "current_stage",
        f"greatest(current_stage, IF({is_sicr}, 'S2', 'S1')) AS proposed_stage",
        f"""CASE WHEN undrawn_commitment <= 0 THEN 'none' WHEN {is_sicr} THEN 'freeze'
                 ELSE 'halve' END AS limit_action""",
        "undrawn_commitment",
        f"""CAST(CASE WHEN undrawn_commitment <= 0 THEN undrawn_commitment WHEN {is_sicr} THEN 0
                      ELSE undrawn_commitment / 2 END AS decimal(18,2)) AS proposed_undrawn""",
    )
