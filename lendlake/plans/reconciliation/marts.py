"""Reconciliation of the warehouse's daily portfolio metrics against the source of truth."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import exprs, labels_where, struct_of
from lendlake.functions.times import DateRange, day_of
from lendlake.plans.quality.alerts import alert_on_reconciliation_failures
from lendlake.sources.findings import RECONCILIATION_LOG, log_findings
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id

# Aggregates over the rows matching the {side} predicate. The mean is exact until it is rounded.
MEASURES = {
    "approvals_total": "count_if({side} AND decision_status = 'approved')",
    "avg_requested_amount": """CAST(try_divide(sum(requested_amount) FILTER (WHERE {side}),
        count(requested_amount) FILTER (WHERE {side})) AS decimal(18,2))""",
    "decisions_total": "count_if({side})",
    "declines_total": "count_if({side} AND decision_status = 'declined')",
}


def compare_marts(source_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Compare source and warehouse measures per day and product type in a single aggregation."""
    date_expr = f"{day_of('requested_at')} AS as_of_date"
    columns = (date_expr, "product_type", "decision_status", "requested_amount")
    union_df = source_df.selectExpr(*columns, "true AS live").union(
        warehouse_df.selectExpr(*columns, "false")
    )
    left, right = (
        struct_of(
            f"{measure.format(side=side)} AS {name}"
            for name, measure in MEASURES.items()
        )
        for side in ("live", "NOT live")
    )
    measures_df = union_df.groupBy("as_of_date", "product_type").agg(
        *exprs(f"{left} l", f"{right} r")
    )
    mismatches_expr = labels_where(
        {name: f"NOT l.{name} <=> r.{name}" for name in MEASURES}
    )
    return measures_df.selectExpr(
        "as_of_date",
        "product_type",
        "l.decisions_total AS left_decisions",
        "r.decisions_total AS right_decisions",
        "l.avg_requested_amount AS left_avg_amount",
        "r.avg_requested_amount AS right_avg_amount",
        f"{mismatches_expr} AS differing",
        """CASE WHEN r.decisions_total = 0 THEN 'missing_in_warehouse'
                WHEN l.decisions_total = 0 THEN 'only_in_warehouse'
                WHEN l <=> r THEN 'agrees' ELSE 'differs' END AS standing""",
        "l <=> r AS passed",
    )


def mart_warehouse_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Reconcile daily portfolio metrics with the warehouse and alert on mismatches."""
    lake = Lake(spark, input_dir, output_dir)
    run_id = new_run_id()
    date_filter = DateRange(since, until).hold("requested_at")
    input_dfs = (
        lake.table(name).filter(date_filter)
        for name in ("decisions", "warehouse_decisions")
    )
    logged_df = log_findings(
        lake.stored(RECONCILIATION_LOG),
        compare_marts(*input_dfs),
        run_id,
        check_name="'mart_warehouse'",
        subject="product_type",
        day="as_of_date",
        left_metric="left_decisions",
        right_metric="right_decisions",
        discrepancy="abs(left_decisions - right_decisions)",
        tolerance="0",
        passed="passed",
    )
    failure_counts = {"mart_warehouse": logged_df.filter("NOT passed").count()}
    alert_on_reconciliation_failures(lake, run_id, as_of, failure_counts)
    return logged_df
