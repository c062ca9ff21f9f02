"""Staging based on both early warnings and arrears, and the resulting provision uplift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import REPORTING_DATE
from lendlake.plans.provisions.early_warning import accounts_with_warnings
from lendlake.plans.provisions.expected_loss import expected_losses, store_provision_run
from lendlake.plans.provisions.staging import (
    exposures_on,
    propose_stages,
    record_stage_changes,
    segment_on,
    staged_accounts,
)
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake


def apply_early_warnings(proposals: DataFrame, warnings: DataFrame) -> DataFrame:
    """Propose stage 2 for flagged accounts, keeping the original proposal in ``arrears_stage``."""
    return proposals.join(warnings, "account_id", "left").selectExpr(
        "* EXCEPT (proposed_stage, changed, reason_code)",
        "signs IS NOT NULL AS sicr",
        "proposed_stage AS arrears_stage",
        "IF(signs IS NULL, proposed_stage, 'S2') AS proposed_stage",
        "IF(signs IS NULL, changed, NOT current_stage <=> 'S2') AS changed",
        """CASE WHEN signs IS NULL THEN reason_code
                WHEN NOT current_stage <=> 'S2' THEN 'sicr' END AS reason_code""",
    )


def restage_on_warnings(lake: Lake, reporting_date: date) -> DataFrame:
    """Like ``restage``, but move flagged accounts to stage 2, with indicators in their events."""
    exposures = exposures_on(lake, reporting_date)
    prior_accounts = staged_accounts(lake, before_restaging_of=reporting_date)
    flagged = accounts_with_warnings(lake, prior_accounts, reporting_date).filter(
        "proposed_stage = 'S2'"
    )
    warnings = materialize(flagged.select("account_id", "signs"))
    proposals = apply_early_warnings(
        propose_stages(exposures, staged_accounts(lake)), warnings
    )
    record_stage_changes(lake, proposals, reporting_date, detail="signs")
    return materialize(
        apply_early_warnings(propose_stages(exposures, prior_accounts), warnings)
    )


def ecl_sicr_staging(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
    run_id: str = "sicr",
) -> DataFrame:
    """Move accounts with a significant increase in credit risk (SICR) to stage 2 and calculate ECL.

    Other accounts are staged by arrears. Stage changes are written to the ledger first, then
    provisions are stored once per date and run ID. ``sicr_uplift`` is the additional ECL compared
    with arrears-only staging.
    """
    lake = Lake(spark, input_dir, output_dir)
    proposals = restage_on_warnings(lake, reporting_date)

    def calculate_ecl(accounts: DataFrame, stage_col: str) -> DataFrame:
        segment = f"{segment_on('as_of_date')} AS segment_id"
        positions = accounts.selectExpr(
            "*", f"{stage_col} AS stage", segment, "changed AS restaged"
        )
        return expected_losses(positions, lake.catalogue, reporting_date)

    provisions = store_provision_run(
        lake, calculate_ecl(proposals, "proposed_stage"), reporting_date, run_id
    )
    baseline_ecl = calculate_ecl(proposals.filter("sicr"), "arrears_stage")
    return (
        proposals.join(
            provisions.select("account_id", "ecl_amount"), "account_id", "left"
        )
        .join(
            baseline_ecl.selectExpr("account_id", "ecl_amount AS unwarned"),
            "account_id",
            "left",
        )
        .selectExpr(
            "account_id",
            "current_stage",
            "sicr",
            "proposed_stage AS new_stage",
            "changed",
            "reason_code",
            "ecl_amount",
            "ecl_amount - IF(sicr, unwarned, ecl_amount) AS sicr_uplift",
        )
    )
