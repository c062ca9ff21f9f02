"""Schema registry: tracks which versions are registered, in use or eligible for retirement."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import TODAY
from lendlake.functions.sql import exprs
from lendlake.functions.times import day_of, in_date_range
from lendlake.operators.picks import latest_per_key
from lendlake.plans.schemas.validation import major_version
from lendlake.sources.catalogue import PRECEDENCE_COLUMNS
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

SCHEMA_REGISTRY = TableSpec("audit/schema_registry", key=("entry_id",))
OBSERVED_VERSIONS = TableSpec(
    "audit/observed_versions", key=("source", "version", "observed_on")
)

_SCHEMA_TAG_COLUMNS = ("schema_source AS source", "schema_version AS version")


def get_current_schemas(entries: DataFrame) -> DataFrame:
    """Return the latest active schema entry for each source."""
    return latest_per_key(
        entries.filter("status = 'active'"), ["source"], PRECEDENCE_COLUMNS
    )


def schema_versions_observed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count bronze objects per source, schema version and day, and flag compatible versions.

    An unknown minor version only adds fields and is accepted; an unknown major version is not.
    """
    lake = Lake(spark, input_dir, output_dir)
    usage = (
        lake.table("bronze_objects")
        .filter("schema_source != '' AND schema_version != ''")
        .groupBy(
            *exprs(*_SCHEMA_TAG_COLUMNS, f"{day_of('received_at')} AS observed_on")
        )
        .agg(*exprs("count(*) AS objects"))
    )
    entries = lake.catalogue.entries("feed_schema")
    registered = entries.groupBy("source").agg(
        *exprs(
            "collect_set(version) AS versions",
            f"collect_set({major_version('version')}) AS majors",
        )
    )
    is_known_major = f"array_contains(majors, {major_version('version')})"
    observed = lake.catalogue.join(usage, registered, ["source"]).selectExpr(
        *usage.columns,
        f"""CASE WHEN array_contains(versions, version) THEN 'registered'
                 WHEN {is_known_major} THEN 'unknown_minor' ELSE 'unknown_major' END AS standing""",
        f"{is_known_major} IS TRUE AS accepted",
    )
    return lake.stored(OBSERVED_VERSIONS).upsert(observed)


def schema_version_retirement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    quiet_days: int = 14,
) -> DataFrame:
    """List each source's schema versions, flagging the current one and unused ones to retire.

    New entries are inserted into the registry table, and its current schemas are exposed as the
    temporary view ``current_feed_schemas``.
    """
    lake = Lake(spark, input_dir, output_dir)
    entries = lake.catalogue.entries("feed_schema")
    registry = lake.stored(SCHEMA_REGISTRY)
    registry.insert_absent(entries)
    get_current_schemas(registry.read()).createOrReplaceTempView("current_feed_schemas")

    is_recent = in_date_range(
        "received_at", today - timedelta(days=quiet_days - 1), today
    )
    usage = (
        lake.table("bronze_objects")
        .groupBy(*exprs(*_SCHEMA_TAG_COLUMNS))
        .agg(
            *exprs(
                "max(received_at) AS last_seen_at", f"count_if({is_recent}) AS recent"
            )
        )
    )
    keys = ["source", "version"]
    current = get_current_schemas(entries).selectExpr(*keys, "true AS is_current")
    versions = latest_per_key(entries, keys, PRECEDENCE_COLUMNS).join(
        current, keys, "left"
    )
    return versions.join(usage, keys, "left").selectExpr(
        *keys,
        "status",
        "is_current IS TRUE AS is_current",
        f"{day_of('last_seen_at')} AS last_seen_on",
        "coalesce(recent, 0) AS recent_objects",
        """status IN ('active', 'deprecated') AND is_current IS NULL AND coalesce(recent, 0) = 0
           AS can_retire""",
    )
