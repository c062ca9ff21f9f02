"""Backtesting of the default probabilities (PD) in past provisions against observed defaults."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import REPORTING_DATE
from lendlake.functions.sql import exprs, literal
from lendlake.plans.provisions.parameters import (
    STAGE_1_HORIZON_MONTHS,
    with_stage_and_segment,
)
from lendlake.plans.provisions.staging import DEFAULT_DAYS, staged_accounts
from lendlake.sources.lake import Lake


def ecl_pd_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Compare 12-month PDs with observed default rates, by segment and stage.

    Includes every month-end cohort whose 12-month horizon ends by ``reporting_date``. Cured
    defaults still count as defaults, and accounts with no later balance count as non-defaulted.
    """
    lake = Lake(spark, input_dir, output_dir)
    exposures = lake.table("exposures").select(
        "account_id", "as_of_date", "days_past_due"
    )
    horizon = f"last_day(add_months(as_of_date, {STAGE_1_HORIZON_MONTHS}))"
    performing = exposures.filter(
        f"""as_of_date = last_day(as_of_date) AND {horizon} <= {literal(reporting_date)}
            AND days_past_due < {DEFAULT_DAYS}"""
    )
    # An account has at most one balance per day, so list size is bounded by the number of days.
    defaults = (
        exposures.filter(f"days_past_due >= {DEFAULT_DAYS}")
        .groupBy("account_id")
        .agg(*exprs("collect_list(as_of_date) AS default_days"))
    )
    has_defaulted = (
        f"exists(default_days, day -> day > as_of_date AND day <= {horizon})"
    )
    cohorts = (
        with_stage_and_segment(performing, staged_accounts(lake))
        .filter("segment_id IS NOT NULL AND stage IN ('S1', 'S2')")
        .join(defaults, "account_id", "left")
        .groupBy("as_of_date", "segment_id", "stage")
        .agg(*exprs("count(*) AS accounts", f"count_if({has_defaulted}) AS defaulted"))
    )
    predictions = lake.catalogue.entries("pd").filter(
        f"basis = 'PIT' AND horizon_months = {STAGE_1_HORIZON_MONTHS}"
    )
    join_keys = ["segment_id", "stage"]
    return lake.catalogue.with_entry(
        cohorts, "pd", predictions, join_keys, "as_of_date"
    ).selectExpr(
        *cohorts.columns,
        "defaulted / accounts AS observed_rate",
        "pd.pd_value AS predicted_pd",
        "try_divide(defaulted / accounts, double(pd.pd_value)) AS ratio",
    )
