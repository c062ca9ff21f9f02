"""Daily decision metrics for the risk team."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of, in_date_range
from lendlake.plans.quality.markers import current_marker_run_id
from lendlake.plans.quality.runs import BLOCKING_RESULTS, all_runs
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

PORTFOLIO_MART = TableSpec(
    "mart/risk_portfolio_daily", key=("as_of_date", "product_type")
)


def portfolio_by_day(decisions: DataFrame, quality_runs: DataFrame) -> DataFrame:
    """Aggregate decisions by day and product type, and join each day's must-pass failure count."""
    decision_metrics = decisions.groupBy(
        *exprs(f"{day_of('requested_at')} AS as_of_date", "product_type")
    ).agg(
        *exprs(
            "count(*) AS decisions_total",
            "count_if(decision_status = 'approved') AS approvals_total",
            "count_if(decision_status = 'declined') AS declines_total",
            "count_if(decision_policy LIKE 'degraded%') AS degraded_total",
            """try_divide(double(sum(requested_amount)), count(requested_amount))
               AS avg_requested_amount""",
        )
    )
    failure_counts = quality_runs.groupBy(
        *exprs(f"{day_of('executed_at')} AS as_of_date")
    ).agg(*exprs(f"sum(size({BLOCKING_RESULTS})) AS failures"))
    return decision_metrics.join(failure_counts, "as_of_date", "left").selectExpr(
        *decision_metrics.columns, "coalesce(failures, 0) AS dq_must_pass_failures"
    )


def risk_portfolio_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
    dq_run_id: str | None = None,
    input_runs_only: bool = False,
) -> DataFrame:
    """Build the daily mart of decisions, approvals and degraded decisions per product type.

    If ``day`` is set, only that day is rebuilt, including late-arriving decisions. Rows are tagged
    with ``dq_run_id``, which defaults to the run ID in the mart layer's marker. Failure counts
    cover the input's quality runs and, unless ``input_runs_only``, those in the output folder.
    """
    lake = Lake(spark, input_dir, output_dir)
    decisions = lake.table("decisions")
    runs = lake.table("dq_runs") if input_runs_only else all_runs(lake)
    if day:
        decisions = decisions.filter(in_date_range("requested_at", day, day))
        runs = runs.filter(in_date_range("executed_at", day, day))
    run_id_expr = (
        f"{literal(dq_run_id or current_marker_run_id(lake, 'mart'))} AS dq_run_id"
    )
    portfolio_df = portfolio_by_day(decisions, runs).selectExpr("*", run_id_expr)
    return lake.stored(PORTFOLIO_MART).upsert(portfolio_df).drop("dq_run_id")
