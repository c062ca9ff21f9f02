"""Decisions versioned by quality run id, so consumers can read the rows that a run checked.

A publish marker may advance to a run only after that run's rows are stored. Rows from all runs are
retained, so a failed or incomplete run hides no data and a rollback can read earlier versions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.functions.sql import literal
from lendlake.plans.marts.portfolio import PORTFOLIO_MART, portfolio_by_day
from lendlake.plans.quality.runs import all_runs
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

STAMPED_DECISIONS = TableSpec(
    "gold/stamped_decisions", key=("dq_run_id", "decision_id")
)


def store_stamped_decisions(
    lake: Lake, decisions_df: DataFrame, run_id_expr: str
) -> None:
    """Tag decisions with the run id from ``run_id_expr`` and insert each once per run."""
    tagged_df = decisions_df.withColumn("dq_run_id", expr(run_id_expr))
    lake.stored(STAMPED_DECISIONS).insert_absent(
        tagged_df.select(*lake.table("decisions").columns)
    )


def read_stamped_decisions(lake: Lake) -> DataFrame:
    """Return the input decisions with their original run ids, plus each stored run's version."""
    return lake.extended("decisions", STAMPED_DECISIONS)


def vouch_for_layers(lake: Lake, green_runs: Mapping[str, str]) -> None:
    """Tag each layer's validated data with the id of the passing run about to be published.

    If the portfolio mart exists, it is rebuilt from the validated decisions.
    """
    decisions_df = lake.table("decisions")
    mart = lake.stored(PORTFOLIO_MART)
    if "gold" in green_runs:
        store_stamped_decisions(lake, decisions_df, literal(green_runs["gold"]))
    if "mart" in green_runs and mart.exists():
        run_id_expr = f"{literal(green_runs['mart'])} AS dq_run_id"
        mart.upsert(
            portfolio_by_day(decisions_df, all_runs(lake)).selectExpr("*", run_id_expr)
        )
