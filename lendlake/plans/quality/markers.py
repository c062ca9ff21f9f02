"""Publication markers: each layer's pointer to its latest green quality run."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lendlake.defaults import AS_OF
from lendlake.functions.sql import exprs, literal, literals
from lendlake.functions.times import elapsed
from lendlake.operators.picks import MergeRule, Pick
from lendlake.plans.quality.runs import GREEN, all_runs, green_runs
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id
from lendlake.sources.store import TableSpec

# The layers that can be published.
LAYERS = ("bronze", "silver", "gold", "mart", "cross_db")

# Merge by timestamp so that replaying an old run cannot move a marker backwards.
MARKER_ORDER = ("last_green_at", "recorded_at", "last_green_run_id")
MARKERS = TableSpec(
    "quality/markers",
    key=("layer",),
    merge=MergeRule(latest=Pick(MARKER_ORDER, values=())),
)


def latest_green_markers(runs: DataFrame) -> DataFrame:
    """Return a marker for each layer's latest green run, at most one per layer in ``LAYERS``."""
    candidates = runs.filter(
        f"publish_layer IN ({literals(LAYERS)}) AND {GREEN}"
    ).selectExpr(
        "publish_layer AS layer",
        "executed_at AS last_green_at",
        "current_timestamp() AS recorded_at",
        "dq_run_id AS last_green_run_id",
    )
    return MARKERS.merge.apply(candidates, MARKERS.key)


def current_marker_run_id(lake: Lake, layer: str) -> str:
    """Return the run ID in a layer's stored marker or, if absent, a new ID that matches no rows."""
    markers_table = lake.stored(MARKERS)
    marker = (
        markers_table.exists()
        and markers_table.read().filter(f"layer = {literal(layer)}").first()
    )
    return marker.last_green_run_id if marker else new_run_id()


def roll_back_marker(
    lake: Lake,
    layer: str,
    dq_run_id: str,
    *,
    by: str,
    at: datetime,
    along_with: Sequence[str] = (),
) -> None:
    """Roll ``layer`` and any ``along_with`` layers back to an earlier green run.

    Logs who requested the rollback. ``last_green_at`` is set to ``at``, so only a green run after
    that time advances the marker again.
    """
    target_run = green_runs(all_runs(lake), layer).filter(
        f"dq_run_id = {literal(dq_run_id)}"
    )
    if target_run.isEmpty():
        raise ValueError(f"{dq_run_id} is not a green run of the {layer} layer")
    notes = f"moved to {dq_run_id} by {by}"
    with lake.runs.record(
        "roll_back_marker", scope=layer, trigger_type="manual", notes=notes
    ):
        lake.stored(MARKERS).upsert(
            target_run.selectExpr(
                f"explode(array({literals([layer, *along_with])})) AS layer",
                f"{literal(at)} AS last_green_at",
                "current_timestamp() AS recorded_at",
                "dq_run_id AS last_green_run_id",
            )
        )
        if current_marker_run_id(lake, layer) != dq_run_id:
            raise ValueError(f"the {layer} marker is newer than {at} and was not moved")


def publication_markers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    stale_after_hours: float = 24.0,
) -> DataFrame:
    """Rebuild each layer's marker from the quality run history and flag stale layers."""
    lake = Lake(spark, input_dir, output_dir)
    runs = all_runs(lake).filter(f"executed_at <= {literal(as_of)}")
    markers = lake.stored(MARKERS).upsert(latest_green_markers(runs))
    layers = spark.sql(f"SELECT explode(array({literals(LAYERS)})) AS layer")
    history = runs.filter(f"publish_layer IN ({literals(LAYERS)})").selectExpr(
        "publish_layer AS layer", "executed_at", "dq_run_id"
    )
    is_after_marker = (
        "struct(executed_at, dq_run_id) > struct(last_green_at, last_green_run_id)"
    )
    layer_status = (
        history.unionByName(layers, allowMissingColumns=True)
        .join(broadcast(markers), "layer", "left")
        .groupBy("layer", "last_green_run_id", "last_green_at")
        .agg(*exprs(f"count_if({is_after_marker}) AS runs_since"))
    )
    age_hours = elapsed("last_green_at", literal(as_of), timedelta(hours=1))
    return layer_status.selectExpr(
        "*",
        f"{age_hours} AS age_hours",
        f"({age_hours} > {literal(stale_after_hours)}) IS NOT FALSE AS stale",
    )
