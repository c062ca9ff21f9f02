"""Scenario-weighted expected credit loss (ECL): provision runs and month-over-month movements."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import REPORTING_DATE
from lendlake.functions.sql import exprs, literal
from lendlake.plans.provisions.parameters import (
    scenario_factors,
    segment_scenarios,
    with_lgd,
    with_pd,
    with_stage_and_segment,
)
from lendlake.plans.provisions.staging import exposures_on, staged_accounts
from lendlake.session import run_concurrently
from lendlake.sources.catalogue import Catalogue
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id
from lendlake.sources.store import TableSpec

PROVISIONS = TableSpec("ledger/provisions", key=("account_id", "as_of_date", "run_id"))
PROVISION_REJECTS = TableSpec("ledger/provision_rejects", key=PROVISIONS.key)
PARAMETER_ISSUES = TableSpec("ledger/parameter_issues")
MOVEMENT_REPORTS = TableSpec("ledger/provision_movements")


def expected_losses(
    positions: DataFrame, catalogue: Catalogue, as_of_date: date
) -> DataFrame:
    """Calculate ECL for one date's exposures, which must have ``stage`` and ``segment_id`` columns.

    No rows are dropped. If an exposure lacks any input, ``missing`` names the first such input
    and ``ecl_amount`` is null.
    """
    enriched = with_lgd(with_pd(positions, "pd", catalogue), "lgd", catalogue)
    enriched = catalogue.join(
        enriched, scenario_factors(catalogue, as_of_date), ["segment_id"]
    ).selectExpr(
        "*",
        "double(outstanding_principal + accrued_profit + ccf * undrawn_commitment) AS ead_used",
        """CASE WHEN stage IS NULL THEN 'stage' WHEN segment_id IS NULL THEN 'segment'
                WHEN pd IS NULL THEN 'pd' WHEN lgd IS NULL THEN 'lgd'
                WHEN loss_factor IS NULL THEN 'scenario' END AS missing""",
    )
    return enriched.selectExpr(
        "account_id",
        "as_of_date",
        "stage",
        "segment_id",
        "restaged" if "restaged" in positions.columns else "false AS restaged",
        "ead_used",
        "IF(missing IS NULL, pd.pd_value * pd_factor, NULL) AS pd_used",
        "IF(missing IS NULL, lgd.lgd_value * lgd_factor, NULL) AS lgd_used",
        "double(pd.pd_value * lgd.lgd_value) * ead_used AS ecl_before_scenarios",
        "double(pd.pd_value * lgd.lgd_value) * loss_factor * ead_used AS ecl_amount",
        "missing",
        "pd.entry_id AS pd_entry_id",
        "lgd.entry_id AS lgd_entry_id",
        "scenario_weights",
    )


def provisions_on(lake: Lake, as_of_date: date) -> DataFrame:
    """Calculate provisions for a date using the recorded stages, without storing the result."""
    positions = with_stage_and_segment(
        exposures_on(lake, as_of_date), staged_accounts(lake)
    )
    return expected_losses(positions, lake.catalogue, as_of_date)


def store_provision_run(
    lake: Lake, losses: DataFrame, as_of_date: date, run_id: str
) -> DataFrame:
    """Write a run's provisions and rejects and return both. Idempotent per date and run ID."""
    run_df = losses.selectExpr("*", f"{literal(run_id)} AS run_id").persist()
    batch_id = f"{as_of_date}/{run_id}"
    try:
        provisioned, rejected = run_concurrently(
            lake.spark,
            partial(
                lake.stored(PROVISIONS).append,
                run_df.filter("missing IS NULL"),
                batch_id,
            ),
            partial(
                lake.stored(PROVISION_REJECTS).append,
                run_df.filter("missing IS NOT NULL"),
                batch_id,
            ),
        )
    finally:
        run_df.unpersist()
    return provisioned.unionByName(rejected)


def ecl_provision_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Calculate and store each account's ECL, flagging accounts with missing parameters.

    Stored rows record the parameter entries and scenario weights used. Reusing a run ID resumes
    that run or returns its stored result; earlier runs are immutable.
    """
    lake = Lake(spark, input_dir, output_dir)
    losses = provisions_on(lake, reporting_date)
    return store_provision_run(
        lake, losses, reporting_date, run_id or new_run_id()
    ).selectExpr(
        "account_id",
        "stage",
        "segment_id",
        "ead_used",
        "pd_used",
        "lgd_used",
        "ecl_amount",
        "missing",
    )


def ecl_month_movement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
    run_id: str | None = None,
    previous_run_id: str | None = None,
) -> DataFrame:
    """Report provision movements since the previous month end, largest absolute change first.

    Each date uses exactly one run: the stored run if its ID is given, otherwise a new calculation.
    """
    lake = Lake(spark, input_dir, output_dir)

    def get_provisions(
        as_of_date: date, stored_run_id: str | None, alias: str
    ) -> DataFrame:
        if stored_run_id is None:
            df = provisions_on(lake, as_of_date).filter("missing IS NULL")
        elif (
            df := lake.stored(PROVISIONS).batch(f"{as_of_date}/{stored_run_id}")
        ) is None:
            raise ValueError(
                f"no provision run {stored_run_id!r} is stored for {as_of_date}"
            )
        return df.selectExpr("account_id", f"struct(stage, ecl_amount) AS {alias}")

    last_month_end = reporting_date.replace(day=1) - timedelta(days=1)
    joined = get_provisions(reporting_date, run_id, "closing").join(
        get_provisions(last_month_end, previous_run_id, "opening"), "account_id", "full"
    )
    report = joined.selectExpr(
        "account_id",
        "coalesce(opening.ecl_amount, 0) AS ecl_prev",
        "coalesce(closing.ecl_amount, 0) AS ecl_now",
        "coalesce(closing.ecl_amount, 0) - coalesce(opening.ecl_amount, 0) AS delta",
        """CASE WHEN opening IS NULL THEN 'new' WHEN closing IS NULL THEN 'gone'
                WHEN opening.stage != closing.stage THEN 'stage_changed'
                ELSE 'remeasured' END AS movement""",
        f"{literal(reporting_date)} AS as_of_date",
        f"{literal(new_run_id())} AS report_id",
    ).orderBy(expr("-abs(delta)"), "account_id")
    return lake.stored(MOVEMENT_REPORTS).append(report).drop("as_of_date", "report_id")


def ecl_scenario_sensitivity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Calculate ECL by segment and stage with each macro scenario in turn weighted at 100%.

    ``contribution`` is the ECL at the scenario's actual weight. Contributions sum to the provision.
    """
    lake = Lake(spark, input_dir, output_dir)
    unadjusted_totals = (
        provisions_on(lake, reporting_date)
        .filter("missing IS NULL")
        .groupBy("segment_id", "stage")
        .agg(*exprs("count(*) AS accounts", "sum(ecl_before_scenarios) AS unadjusted"))
    )
    scenarios = segment_scenarios(lake.catalogue, reporting_date)
    return unadjusted_totals.join(scenarios, "segment_id").selectExpr(
        "scenario_id",
        "segment_id",
        "stage",
        "accounts",
        "weight",
        "unadjusted * pd_multiplier * lgd_multiplier AS ecl_if_certain",
        "unadjusted * pd_multiplier * lgd_multiplier * weight AS contribution",
    )
