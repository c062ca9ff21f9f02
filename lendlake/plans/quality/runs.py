"""Data quality run history and the pass criteria for a run."""

from pyspark.sql import DataFrame

from lendlake.functions.sql import literal
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import INPUT_SCHEMAS
from lendlake.sources.store import TableSpec

RUNS = TableSpec("quality/runs", key=("dq_run_id",), columns=INPUT_SCHEMAS["dq_runs"])

# The rule results of a run that block publication.
BLOCKING_RESULTS = (
    "coalesce(filter(results, r -> r.severity = 'MUST_PASS' AND NOT r.passed), array())"
)

# Warnings, reconciliations and anomalies never fail a run.
GREEN = f"(status = 'succeeded' AND size({BLOCKING_RESULTS}) = 0)"


def all_runs(lake: Lake) -> DataFrame:
    """Return the runs from the input table combined with those recorded by later jobs."""
    return lake.extended("dq_runs", RUNS)


def green_runs(runs_df: DataFrame, layer: str) -> DataFrame:
    """Return ``executed_at`` and ``dq_run_id`` for the runs eligible to publish a layer."""
    passed_df = runs_df.filter(f"publish_layer = {literal(layer)} AND {GREEN}")
    return passed_df.selectExpr("executed_at", "dq_run_id")
