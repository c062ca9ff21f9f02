"""The immutable bronze store for raw deliveries, and its manifest."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import literal
from lendlake.functions.times import day_of
from lendlake.operators.ordered import with_totals_before
from lendlake.plans.ingest.loading import (
    ARRIVAL_ORDER,
    OBJECT_METADATA_COLUMNS,
    OBJECT_KEY,
    unprocessed,
)
from lendlake.session import run_concurrently
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

RAW_OBJECTS = TableSpec(
    "bronze/objects", OBJECT_KEY, partition_by=("source", "ingest_date")
)
MANIFEST = TableSpec("audit/manifest", OBJECT_KEY)
HASH_LOG = TableSpec("audit/payload_hashes", OBJECT_KEY)


def with_versions(manifest: DataFrame) -> DataFrame:
    """Assign version numbers per object key and flag whether each delivery's hash changed."""
    history = with_totals_before(
        manifest,
        ["object_key"],
        ARRIVAL_ORDER,
        earlier=("sum", "1"),
        previous=("max", "struct(received_at, object_id, sha256_hex)"),
    )
    return history.selectExpr(
        "* EXCEPT (earlier, previous)",
        "earlier + 1 AS version",
        """CASE WHEN earlier = 0 THEN 'first'
                WHEN previous.sha256_hex = sha256_hex THEN 'same' ELSE 'drifted' END AS change""",
    )


def bronze_landing_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store raw deliveries as-is and return the manifest, flagging content changes on redelivery.

    Versions are assigned at read time because a late-arriving object renumbers subsequent ones.
    """
    lake = Lake(spark, input_dir, output_dir)
    manifest = lake.stored(MANIFEST)
    pending = unprocessed(lake.table("bronze_objects"), manifest)
    if pending is not None:
        with lake.runs.record("landing") as run:
            new_objects = pending.selectExpr(
                "*", f"{day_of('received_at')} AS ingest_date"
            )
            run_id = f"{literal(run.run_id)} AS run_id"

            def log_hashes() -> DataFrame:
                metadata = materialize(
                    new_objects.selectExpr(
                        *OBJECT_METADATA_COLUMNS, "ingest_date", run_id
                    )
                )
                lake.stored(HASH_LOG).insert_absent(
                    metadata.select(
                        "source",
                        "external_id",
                        *OBJECT_KEY,
                        "sha256_hex",
                        "received_at",
                    )
                )
                return metadata

            manifest_entries, _ = run_concurrently(
                spark,
                log_hashes,
                lambda: lake.stored(RAW_OBJECTS).insert_absent(new_objects),
            )
            manifest.append(manifest_entries)
    return with_versions(manifest.read()).selectExpr(
        "object_id",
        "source",
        "object_key",
        "external_id",
        "ingest_date",
        "content_type",
        "byte_count",
        "sha256_hex",
        "version",
        "change",
    )
