"""Rule coverage and promotion reports based on quality run history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import TODAY
from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of, start_of_day
from lendlake.plans.quality.runs import all_runs
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

RULE_TARGETS = TableSpec("quality/rule_targets", key=("rule_id", "table_name"))

_TABLE_REFERENCE_PATTERN = r"(?i)\b(?:from|join)(?U:\s+)(?=([a-z0-9_.]+))"


def dq_rule_targets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Map each rule to the tables it references and its latest result, for impact analysis."""
    lake = Lake(spark, input_dir, output_dir)
    rule_sql = "concat_ws(';', sql_check, sql_metric)"
    table_refs = f"transform(regexp_extract_all({rule_sql}, {literal(_TABLE_REFERENCE_PATTERN)}), t -> lower(t))"
    rules = lake.catalogue.in_force("dq_rule", ["rule_id"], today).filter("enabled")
    latest_runs = (
        all_runs(lake)
        .selectExpr("executed_at", "dq_run_id", "inline(results)")
        .groupBy("rule_id")
        .agg(
            expr(
                "max(struct(executed_at, dq_run_id, NOT passed AS failed)) AS last_run"
            )
        )
    )
    targets = (
        rules.selectExpr("rule_id", f"array_distinct({table_refs}) AS tables")
        .join(latest_runs, "rule_id", "left")
        .selectExpr(
            "rule_id",
            "explode(tables) AS table_name",
            "IF(size(tables) > 1, 'cross_table', 'table') AS kind",
            "last_run.executed_at AS last_run_at",
            "NOT last_run.failed AS last_passed",
        )
    )
    return lake.stored(RULE_TARGETS).upsert(targets)


def dq_rule_promotion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    clean_days: int = 14,
) -> DataFrame:
    """Flag warning rules for promotion to must-pass after ``clean_days`` consecutive passing days.

    A day without a result breaks a streak, just as a failure does.
    """
    runs = all_runs(Lake(spark, input_dir, output_dir))
    daily_results = (
        runs.filter(f"executed_at < {literal(start_of_day(today + timedelta(days=1)))}")
        .selectExpr(f"{day_of('executed_at')} AS day", "inline(results)")
        .filter("severity = 'WARN'")
        .groupBy("rule_id", "day")
        .agg(expr("bool_and(passed) AS clean"))
    )
    # Gaps and islands: date minus row number is constant for consecutive days with the same status.
    streak_id = (
        "unix_date(day) - row_number() OVER (PARTITION BY rule_id ORDER BY clean, day)"
    )
    streaks = (
        daily_results.selectExpr("*", f"{streak_id} AS streak")
        .groupBy("rule_id", "clean", "streak")
        .agg(*exprs("count(*) AS length", "max(day) AS last_day"))
    )
    return (
        streaks.groupBy("rule_id")
        .agg(
            *exprs(
                f"max(IF(clean AND last_day = {literal(today)}, length, 0)) AS current_streak",
                "max(IF(clean, length, 0)) AS longest_streak",
                "max(last_day) FILTER (WHERE NOT clean) AS last_failed_on",
            )
        )
        .selectExpr("*", f"current_streak >= {literal(clean_days)} AS promote")
    )
