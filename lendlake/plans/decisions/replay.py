"""Replay snapshots to verify that they and the raw objects they reference are unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.functions.sql import exprs, literal, with_computed
from lendlake.operators.joins import lookup_join, prefilter
from lendlake.plans.decisions.evidence import all_snapshots, with_payload
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id
from lendlake.sources.store import TableSpec

ARTIFACT_CHECKS = TableSpec("audit/artifact_checks")


def check_artifacts(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each artifact's ``expected_hash`` and the ``actual_hash`` of its latest version."""
    latest_hashes = (
        objects.selectExpr(
            "object_key", "received_at", "object_id", "sha2(body, 256) AS hash"
        )
        .groupBy("object_key")
        .agg(expr("max_by(hash, struct(received_at, object_id)) AS actual_hash"))
    )
    artifacts = snapshots.selectExpr("snapshot_id", "inline(artifacts)")
    return lookup_join(artifacts, latest_hashes, ["object_key"]).selectExpr(
        "snapshot_id",
        "source",
        "object_key",
        "sha256_hex AS expected_hash",
        "actual_hash",
    )


def verdicts(snapshots: DataFrame, checks: DataFrame) -> DataFrame:
    """Return a verification result per snapshot, from its recomputed hash and artifact checks."""
    failure_counts = (
        checks.filter("NOT actual_hash <=> expected_hash")
        .groupBy("snapshot_id")
        .agg(
            *exprs(
                "count_if(actual_hash IS NULL) AS missing",
                "count(actual_hash) AS changed",
            )
        )
    )
    rehashed = with_computed(
        with_payload(snapshots), recomputed_hash="sha2(payload, 256)"
    )
    hashes = rehashed.selectExpr(
        "snapshot_id",
        "decision_id",
        "recomputed_hash",
        "recomputed_hash <=> sha256_hex AS hash_matches",
        "bigint(coalesce(array_size(artifacts), 0)) AS artifacts_total",
    )
    return hashes.join(failure_counts, "snapshot_id", "left").selectExpr(
        *hashes.columns,
        "coalesce(missing, 0) AS artifacts_missing",
        "coalesce(changed, 0) AS artifacts_changed",
        "hash_matches AND missing IS NULL AS verified",
    )


def _prefilter_referenced_objects(
    snapshots: DataFrame, objects: DataFrame
) -> DataFrame:
    referenced_keys = snapshots.selectExpr(
        "explode(artifacts.object_key) AS object_key"
    )
    return prefilter(objects, referenced_keys, "object_key")


def replay_some(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """Verify a small subset of snapshots, hashing only the objects they reference."""
    return verdicts(
        snapshots,
        check_artifacts(snapshots, _prefilter_referenced_objects(snapshots, objects)),
    )


def snapshot_replay_verify(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    decision_id: str | None = None,
) -> DataFrame:
    """Recompute the hash of every snapshot and of every raw object it references.

    Pass ``decision_id`` to replay only that decision. Each artifact's expected and actual hashes
    are logged. A missing object fails verification for its snapshot but does not fail the job.
    """
    lake = Lake(spark, input_dir, output_dir)
    snapshots = all_snapshots(lake)
    objects = lake.table("bronze_objects")
    if decision_id is not None:
        snapshots = snapshots.filter(f"decision_id = {literal(decision_id)}")
        objects = _prefilter_referenced_objects(snapshots, objects)
    checks = check_artifacts(snapshots, objects).selectExpr(
        "*", f"{literal(new_run_id())} AS run_id", "current_timestamp() AS logged_at"
    )
    return verdicts(snapshots, lake.stored(ARTIFACT_CHECKS).append(checks))
