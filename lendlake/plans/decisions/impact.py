"""Impact analysis for raw objects that went missing or changed after a decision used them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import REPORTING_DATE
from lendlake.functions.sql import exprs
from lendlake.operators.joins import lookup_join
from lendlake.plans.decisions.evidence import all_snapshots
from lendlake.plans.decisions.replay import check_artifacts
from lendlake.plans.provisions.staging import exposures_on
from lendlake.sources.lake import Lake


def raw_object_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Trace each missing or changed raw object to its downstream snapshots, decisions and loans.

    A decision or loan is counted once per object, even if several snapshots reference that object.
    """
    lake = Lake(spark, input_dir, output_dir)
    snapshots = all_snapshots(lake)
    broken_refs = (
        check_artifacts(snapshots, lake.table("bronze_objects"))
        .filter("NOT actual_hash <=> expected_hash")
        .selectExpr(
            "snapshot_id",
            "object_key",
            "nvl2(actual_hash, 'changed', 'missing') problem",
        )
        .distinct()
        .join(snapshots, "snapshot_id")
        .groupBy("object_key", "problem", "decision_id")
        .agg(*exprs("count(*) AS snapshots", "min(snapshot_ts) AS first_used_at"))
    )
    loans = (
        lake.table("credit_accounts")
        .filter("status = 'active'")
        .join(exposures_on(lake, reporting_date), "account_id", "left")
        .groupBy("decision_id")
        .agg(*exprs("count(*) AS accounts", "sum(outstanding_principal) AS principal"))
    )
    statuses = lake.table("decisions").select("decision_id", "decision_status")
    impacted = lookup_join(
        lookup_join(broken_refs, statuses, ["decision_id"]), loans, ["decision_id"]
    )
    return impacted.groupBy("object_key", "problem").agg(
        *exprs(
            "sum(snapshots) AS snapshots",
            "min(first_used_at) AS first_used_at",
            "count(*) AS decisions",
            "count_if(decision_status = 'approved') AS approvals",
            "coalesce(sum(accounts), 0) AS open_accounts",
            "CAST(coalesce(sum(principal), 0) AS decimal(28,2)) AS principal_at_stake",
        )
    )
