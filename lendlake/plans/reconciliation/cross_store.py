"""Daily cross-store reconciliation, and a lightweight tamper check for use between daily runs."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from math import sqrt

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import literal, literals
from lendlake.functions.times import DateRange
from lendlake.operators.ordered import with_totals_before
from lendlake.plans.decisions.evidence import all_snapshots
from lendlake.plans.decisions.replay import replay_some
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.quality.alerts import alert_on_reconciliation_failures
from lendlake.plans.quality.runs import RUNS
from lendlake.plans.reconciliation.parity import (
    compare_bronze_silver,
    compare_silver_gold,
    compare_warehouse,
    find_unmatched_objects,
)
from lendlake.session import run_concurrently
from lendlake.sources.findings import RECONCILIATION_LOG, log_findings
from lendlake.sources.folders import materialize, drop_scratch_tables, create_small_df
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id

REPLAY_WINDOW = timedelta(hours=24)
MAX_LISTED_MISMATCHES = 20
SPARE_DEVIATIONS = 5


def _read_recent_snapshots(lake: Lake, as_of: datetime) -> DataFrame:
    time_filter = (
        f"snapshot_ts BETWEEN {literal(as_of - REPLAY_WINDOW)} AND {literal(as_of)}"
    )
    return all_snapshots(lake).filter(time_filter)


def _sample_snapshot_ids(
    snapshots_df: DataFrame, sample_size: int, population: int, seed: int
) -> DataFrame:
    """Sample snapshot ids uniformly by selecting those with the lowest seeded hashes.

    Only hashes up to a threshold are ranked. The threshold doubles until enough ids qualify.
    """
    hash_expr = f"xxhash64({literal(seed)}, snapshot_id) / pow(2, 64) + 0.5 AS lot"
    hashed_df = snapshots_df.selectExpr("snapshot_id", hash_expr)
    threshold = (sample_size + SPARE_DEVIATIONS * sqrt(sample_size + 10)) / max(
        population, 1
    )
    while (
        candidates_df := materialize(hashed_df.filter(hashed_df.lot <= threshold))
    ).count() < min(sample_size, population):
        threshold *= 2
    ranked_df = with_totals_before(
        candidates_df, [], ["lot", "snapshot_id"], luckier=("sum", "1")
    )
    return ranked_df.filter(f"luckier < {sample_size}")


def snapshot_replay_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    share: Decimal = Decimal("0.01"),
    seed: int | None = None,
) -> DataFrame:
    """Replay a random sample of the last day's snapshots (at least one) as a quick tamper check.

    The default seed is derived from ``as_of``, so a failed check cannot be made to pass by
    rerunning it. Pass a ``seed`` to make the sample unpredictable. The seed is always logged.
    """
    lake = Lake(spark, input_dir, output_dir)
    seed = int(as_of.timestamp()) if seed is None else seed
    recent_df = _read_recent_snapshots(lake, as_of)
    population = recent_df.count()
    sampled_ids_df = _sample_snapshot_ids(
        recent_df, max(1, int(population * share)), population, seed
    )
    sample_df = materialize(recent_df.join(sampled_ids_df, "snapshot_id", "left_semi"))
    replayed_df = materialize(replay_some(sample_df, lake.table("bronze_objects")))
    mismatches = (
        replayed_df.filter("NOT verified")
        .orderBy("snapshot_id")
        .take(MAX_LISTED_MISMATCHES)
    )
    mismatch_ids_sql = literals(row.snapshot_id for row in mismatches)
    summary_df = replayed_df.selectExpr(
        "'snapshot_replay_sample' AS name",
        f"{population}L AS population",
        "count(*) AS sampled",
        "sort_array(collect_list(snapshot_id)) AS sampled_ids",
        "count_if(NOT verified) AS mismatches",
        f"CAST(array({mismatch_ids_sql}) AS array<string>) AS mismatch_ids",
        "count_if(NOT verified) = 0 AS passed",
    )
    return log_findings(
        lake.stored(RECONCILIATION_LOG),
        summary_df,
        check_name="name",
        subject=literal(f"seed {seed}"),
        left_metric="sampled",
        right_metric="sampled - mismatches",
        discrepancy="mismatches",
        tolerance="0",
        passed="passed",
    )


def _log_row_results(
    lake: Lake, run_id: str, check_name: str, results_df: DataFrame, subject: str
) -> DataFrame:
    return log_findings(
        lake.stored(RECONCILIATION_LOG),
        results_df,
        run_id,
        once_as=check_name,
        check_name=literal(check_name),
        subject=subject,
        tolerance="0",
        passed="passed",
    )


def _reconcile_bronze_audit(lake: Lake, run_id: str, days: DateRange) -> DataFrame:
    unmatched_df = find_unmatched_objects(lake, days).selectExpr("*", "false AS passed")
    return _log_row_results(lake, run_id, "bronze_audit", unmatched_df, "object_key")


def _replay_recent_snapshots(lake: Lake, run_id: str, as_of: datetime) -> DataFrame:
    # Replay reads the snapshots four times, so materialize them to scan the history only once.
    recent_df = materialize(_read_recent_snapshots(lake, as_of))
    replayed_df = replay_some(recent_df, lake.table("bronze_objects"))
    results_df = replayed_df.withColumnRenamed("verified", "passed")
    logged_df = _log_row_results(lake, run_id, "replay", results_df, "snapshot_id")
    drop_scratch_tables(recent_df)
    return logged_df


def reconcile(
    lake: Lake, run_id: str, as_of: datetime, days: DateRange
) -> dict[str, int]:
    """Run and log all cross-store checks concurrently, and return the failure count per check.

    Snapshot replay always covers the 24 hours up to ``as_of``. The other checks cover ``days``.
    """
    checks = {
        "bronze_audit": partial(_reconcile_bronze_audit, days=days),
        "bronze_silver": partial(compare_bronze_silver, days=days),
        "silver_gold": partial(compare_silver_gold, days=days),
        "warehouse": partial(compare_warehouse, days=days),
        "replay": partial(_replay_recent_snapshots, as_of=as_of),
    }

    def count_failures(name: str) -> int:
        return checks[name](lake, run_id).filter("NOT passed").count()

    counts = run_concurrently(
        lake.spark, *(partial(count_failures, name) for name in checks)
    )
    return dict(zip(checks, counts, strict=True))


def reconcile_cross_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Run all cross-store checks under one run id, and alert if publication should be blocked.

    The run is appended to the quality run history, which feeds the scorecard. To gate publish
    markers on the result, use ``reconciled_publish_gate``.
    """
    lake = Lake(spark, input_dir, output_dir)
    run_id = new_run_id()
    FRAUD.conform_once(lake)
    failure_counts = reconcile(lake, run_id, as_of, DateRange(since, until))
    results = [
        {"name": name, "layer": "cross_db", "failures": count, "passed": not count}
        for name, count in failure_counts.items()
    ]
    run_record = {"dq_run_id": run_id, "executed_at": as_of, "status": "succeeded"}
    lake.stored(RUNS).append(
        create_small_df(
            spark, [run_record | {"reconciliations": results}], RUNS.columns
        )
    )
    alert_on_reconciliation_failures(lake, run_id, as_of, failure_counts)
    return create_small_df(
        spark, results, "name string, failures bigint, passed boolean"
    ).selectExpr(
        "name AS check_name",
        "failures",
        "passed",
        f"{literal(any(failure_counts.values()))} AS hold_publication",
    )
