"""The daily flow from raw feeds to published marts."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import literal
from lendlake.plans.decisions.policy import decision_policy_derive
from lendlake.plans.decisions.snapshots import decision_snapshot_write
from lendlake.plans.identity.keys import identity_observations_build
from lendlake.plans.identity.resolution import identity_resolve
from lendlake.plans.ingest.bureau import bureau_xml_ingest
from lendlake.plans.ingest.fraud import fraud_score_ingest
from lendlake.plans.ingest.profiles import profile_load
from lendlake.plans.ingest.screenings import aml_reconcile
from lendlake.plans.marts.features import customer_risk_features_latest
from lendlake.plans.marts.portfolio import risk_portfolio_daily
from lendlake.plans.marts.scorecard import dq_scorecard_daily
from lendlake.plans.quality.gate import dq_run_and_publish
from lendlake.plans.quality.reconciled_gate import reconciled_publish_gate
from lendlake.session import run_concurrently
from lendlake.sources.folders import create_small_df
from lendlake.sources.lake import Lake

MART_PUBLISHED_CONDITION = "mart layer published"

# Each job with its position. The jobs of one wave do not depend on each other.
INGEST_JOBS = {
    1: bureau_xml_ingest,
    2: fraud_score_ingest,
    3: aml_reconcile,
    4: profile_load,
}
DECISION_JOBS = {
    5: identity_observations_build,
    6: identity_resolve,
    7: decision_policy_derive,
    8: decision_snapshot_write,
}
GATE_JOBS = {9: dq_run_and_publish}
RECONCILED_GATE_JOBS = {9: reconciled_publish_gate}
MART_JOBS = {
    10: risk_portfolio_daily,
    11: dq_scorecard_daily,
    12: customer_risk_features_latest,
}


def feeds_to_marts_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    reconciled: bool = False,
) -> DataFrame:
    """Run everything from raw feeds through identity, policy, snapshots and the gate to the marts.

    Later jobs read what earlier ones stored. If the gate does not publish the mart layer, the marts
    are held as they were. Starting again with the same ``as_of`` skips the jobs that finished.
    The gate runs the catalogue's rules, each for its own layer. If ``reconciled``, it is
    ``reconciled_publish_gate`` instead, so that a failure in any layer or store holds the marts.
    """
    lake = Lake(spark, input_dir, output_dir)
    scope = as_of.astimezone(UTC).isoformat()
    finished = lake.runs.succeeded(
        f"trigger_type = 'flow' AND scope = {literal(scope)}"
    )
    # The marts leave out this flow's own gate runs, which a restart could record twice.
    parameters = {
        decision_snapshot_write: {"as_of": as_of},
        dq_run_and_publish: {"as_of": as_of},
        reconciled_publish_gate: {"as_of": as_of, "run_id": f"flow-{scope}"},
        risk_portfolio_daily: {"input_runs_only": True},
        dq_scorecard_daily: {"input_runs_only": True},
    }

    def run_job(position: int, job: Callable[..., DataFrame]) -> dict:
        name = job.__name__
        if (run := finished.get((name, scope))) is None:
            with lake.runs.record(name, scope=scope, trigger_type="flow") as run:
                rows = job(
                    spark, lake.input_dir, lake.output_dir, **parameters.get(job, {})
                )
                run.rows_stored = rows.count()
                if (
                    position in GATE_JOBS
                    and not rows.filter("layer = 'mart' AND published").isEmpty()
                ):
                    run.notes = MART_PUBLISHED_CONDITION
        done = {"status": "done", "rows_stored": run.rows_stored, "notes": run.notes}
        return {"job": name, "position": position, **done}

    def run_wave(jobs: dict[int, Callable[..., DataFrame]]) -> list[dict]:
        return run_concurrently(
            spark, *(partial(run_job, *numbered) for numbered in jobs.items())
        )

    gate = RECONCILED_GATE_JOBS if reconciled else GATE_JOBS
    report = [*run_wave(INGEST_JOBS), *run_wave(DECISION_JOBS), *run_wave(gate)]
    if report[-1]["notes"] == MART_PUBLISHED_CONDITION:
        report += run_wave(MART_JOBS)
    else:
        report += [
            {
                "job": job.__name__,
                "position": position,
                "status": "held",
                "rows_stored": 0,
            }
            for position, job in MART_JOBS.items()
        ]
    return create_small_df(
        spark, report, "job string, position int, status string, rows_stored bigint"
    )
