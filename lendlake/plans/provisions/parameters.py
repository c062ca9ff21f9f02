"""Effective-dated probability of default (PD), loss given default (LGD) and macro scenarios."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs, literal
from lendlake.plans.provisions.staging import segment_on, stage_on, staged_accounts
from lendlake.sources.catalogue import Catalogue, is_effective_on
from lendlake.sources.lake import Lake

STAGE_1_HORIZON_MONTHS = 12

# Maps each catalogue entry kind to the field that must be between 0 and 1.
_FRACTION_FIELDS = {"pd": "pd_value", "lgd": "lgd_value", "macro_scenario": "weight"}


def with_pd(
    df: DataFrame, name: str, catalogue: Catalogue, basis: str = "PIT"
) -> DataFrame:
    """Add the PD entry for each row's ``segment_id``, ``stage`` and ``as_of_date``.

    Stage 1 uses the 12-month PD. Later stages use the lifetime PD (the longest available horizon).
    """
    entries = catalogue.entries("pd").filter(
        f"basis = {literal(basis)} AND (stage != 'S1' OR horizon_months = {STAGE_1_HORIZON_MONTHS})"
    )
    join_keys = ["segment_id", "stage"]
    return catalogue.with_entry(
        df, name, entries, join_keys, "as_of_date", prefer=["horizon_months"]
    )


def with_lgd(
    df: DataFrame, name: str, catalogue: Catalogue, basis: str = "PIT"
) -> DataFrame:
    """Add the LGD entry for each row's ``segment_id`` and ``as_of_date``."""
    entries = catalogue.entries("lgd").filter(f"basis = {literal(basis)}")
    return catalogue.with_entry(df, name, entries, ["segment_id"], "as_of_date")


def segment_scenarios(catalogue: Catalogue, as_of_date: date) -> DataFrame:
    """Return the segment overlays effective on a date, joined to their scenario weights."""
    scenarios = catalogue.in_force("macro_scenario", ["scenario_id"], as_of_date)
    overlays = catalogue.in_force(
        "macro_overlay", ["scenario_id", "segment_id"], as_of_date
    )
    return overlays.join(scenarios.select("scenario_id", "weight"), "scenario_id")


def scenario_factors(catalogue: Catalogue, as_of_date: date) -> DataFrame:
    """Calculate scenario-weighted PD, LGD and loss factors per segment using exact decimal sums.

    Expected loss is linear in these factors, which avoids a fan-out of accounts by scenario.
    """
    return (
        segment_scenarios(catalogue, as_of_date)
        .groupBy("segment_id")
        .agg(
            *exprs(
                "try_divide(double(sum(weight * pd_multiplier)), sum(weight)) AS pd_factor",
                "try_divide(double(sum(weight * lgd_multiplier)), sum(weight)) AS lgd_factor",
                "double(sum(weight * pd_multiplier * lgd_multiplier)) AS loss_factor",
                """map_from_entries(sort_array(collect_list(struct(scenario_id, weight))))
                   AS scenario_weights""",
            )
        )
    )


def values_out_of_range(catalogue: Catalogue, as_of_date: date) -> DataFrame:
    """Return PD, LGD and scenario weight entries effective on a date that fall outside [0, 1]."""
    value_dfs = (
        catalogue.entries(kind)
        .filter(is_effective_on(literal(as_of_date)))
        .selectExpr("entry_id", f"{literal(kind)} AS kind", f"{column} AS value")
        for kind, column in _FRACTION_FIELDS.items()
    )
    return reduce(DataFrame.union, value_dfs).filter("value NOT BETWEEN 0 AND 1")


def with_stage_and_segment(exposures: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``stage`` and ``segment_id`` as of each exposure's date."""
    return exposures.join(accounts, "account_id", "left").selectExpr(
        *exposures.columns,
        f"{stage_on('as_of_date')} AS stage",
        f"{segment_on('as_of_date')} AS segment_id",
    )


def ecl_parameter_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the stage, segment, and PIT and TTC parameters as of each exposure's date."""
    lake = Lake(spark, input_dir, output_dir)
    positions = with_stage_and_segment(lake.table("exposures"), staged_accounts(lake))
    for basis in ("PIT", "TTC"):
        positions = with_pd(positions, f"pd_{basis}", lake.catalogue, basis)
        positions = with_lgd(positions, f"lgd_{basis}", lake.catalogue, basis)
    return positions.selectExpr(
        "account_id",
        "as_of_date",
        "stage",
        "segment_id",
        "pd_PIT.pd_value AS pit_pd",
        "pd_TTC.pd_value AS ttc_pd",
        "lgd_PIT.lgd_value AS pit_lgd",
        "lgd_TTC.lgd_value AS ttc_lgd",
    )
