"""The month-end close: staging, provisions and their totals in one restartable run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import REPORTING_DATE
from lendlake.functions.sql import exprs, literal
from lendlake.plans.provisions.expected_loss import (
    PARAMETER_ISSUES,
    expected_losses,
    store_provision_run,
)
from lendlake.plans.provisions.parameters import values_out_of_range
from lendlake.plans.provisions.significant_increase import restage_on_warnings
from lendlake.plans.provisions.staging import restage, segment_on
from lendlake.session import run_concurrently
from lendlake.sources.lake import Lake


def ecl_month_end_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
    run_id: str = "close",
    heed_warnings: bool = False,
) -> DataFrame:
    """Restage all accounts, store their provisions and return totals by segment and stage.

    Parameters outside [0, 1] are logged to a separate table. Rerun with the same run ID to resume
    an interrupted close, or use a new ID to recalculate after corrections. Staging is based on
    arrears; set ``heed_warnings`` to also apply early warnings, as ``ecl_sicr_staging`` does.
    Overriding a stage already recorded for the same date is reported as a conflict.
    """
    lake = Lake(spark, input_dir, output_dir)
    issues = values_out_of_range(lake.catalogue, reporting_date).selectExpr(
        "*", f"{literal(reporting_date)} AS as_of_date", f"{literal(run_id)} AS run_id"
    )
    proposals, _ = run_concurrently(
        spark,
        partial(
            restage_on_warnings if heed_warnings else restage, lake, reporting_date
        ),
        partial(
            lake.stored(PARAMETER_ISSUES).append, issues, f"{reporting_date}/{run_id}"
        ),
    )
    positions = proposals.selectExpr(
        "*",
        "proposed_stage AS stage",
        f"{segment_on('as_of_date')} AS segment_id",
        "changed AS restaged",
    )
    losses = expected_losses(positions, lake.catalogue, reporting_date)
    totals = (
        store_provision_run(lake, losses, reporting_date, run_id)
        .groupBy(*exprs("coalesce(segment_id, 'unassigned') AS segment_id", "stage"))
        .agg(
            *exprs(
                "count(*) AS accounts",
                "count_if(restaged) AS restaged",
                "count(missing) AS unprovisioned",
                "sum(IF(missing IS NULL, ead_used, 0)) AS ead_total",
                "coalesce(sum(ecl_amount), 0) AS ecl_total",
            )
        )
    )
    return totals.selectExpr("*", "try_divide(ecl_total, ead_total) AS coverage")
