"""Daily data quality scorecard for the data team."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs
from lendlake.functions.times import day_of, in_date_range
from lendlake.plans.quality.runs import all_runs
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

SCORECARD_MART = TableSpec("mart/dq_scorecard_daily", key=("as_of_date", "layer"))


def scorecard_by_day(quality_runs: DataFrame) -> DataFrame:
    """Count failed rules, failed reconciliations and anomalies per day and layer in one pass."""
    findings = quality_runs.selectExpr(
        f"{day_of('executed_at')} AS as_of_date",
        """inline(flatten(array_compact(array(
               transform(results, x -> struct(
                   x.layer, concat('rule:', x.severity) AS kind, NOT x.passed AS bad)),
               transform(reconciliations, x -> struct(
                   x.layer, 'reconciliation' AS kind, NOT x.passed AS bad)),
               transform(anomalies, x -> struct(
                   x.layer, 'anomaly' AS kind, x.severity IN ('warn', 'page') AS bad))))))""",
    )
    return findings.groupBy("as_of_date", "layer").agg(
        *exprs(
            "count_if(bad AND kind = 'rule:MUST_PASS') AS must_pass_failed",
            "count_if(bad AND kind = 'rule:WARN') AS warn_failed",
            "count_if(bad AND kind = 'reconciliation') AS reconciliation_failed",
            "count_if(bad AND kind = 'anomaly') AS anomaly_count",
        )
    )


def dq_scorecard_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
    input_runs_only: bool = False,
) -> DataFrame:
    """Build the daily scorecard of failed rules, failed reconciliations and anomalies per layer.

    If ``day`` is set, only that day is rebuilt. Counts cover the input's quality runs and, unless
    ``input_runs_only``, those in the output folder.
    """
    lake = Lake(spark, input_dir, output_dir)
    runs = lake.table("dq_runs") if input_runs_only else all_runs(lake)
    if day:
        runs = runs.filter(in_date_range("executed_at", day, day))
    return lake.stored(SCORECARD_MART).upsert(scorecard_by_day(runs))
