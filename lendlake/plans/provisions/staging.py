"""Credit staging. An account's stage comes from its latest event in an append-only log."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import REPORTING_DATE
from lendlake.functions.sql import exprs, literal, with_computed
from lendlake.functions.times import month_of
from lendlake.operators.ordered import with_totals_before
from lendlake.plans.quality.alerts import raise_alert
from lendlake.session import run_concurrently
from lendlake.sources.catalogue import is_effective_on
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

# Days-past-due thresholds for a significant increase in credit risk and for default.
STAGE_2_DAYS = 30
DEFAULT_DAYS = 90

STAGE_EVENTS = TableSpec(
    "ledger/stage_events",
    key=("stage_event_id",),
    columns="""
        account_id string, stage_event_id bigint, as_of_date date, prev_stage string,
        new_stage string, reason_code string, decided_by string, detail array<string>""",
)
STAGE_CONFLICTS = TableSpec("ledger/stage_conflicts")

_STAGE_TIMELINE = (
    "transform(stage_events, e -> struct(e.as_of_date, e.stage_event_id, e.new_stage))"
)


def stage_on(date_expr: str) -> str:
    """Return a SQL expression for an account's stage on a date, or null before its first event."""
    return f"array_max(filter({_STAGE_TIMELINE}, step -> step.as_of_date <= {date_expr})).new_stage"


def segment_on(date_expr: str) -> str:
    """Return a SQL expression for an account's risk segment on a date, or null if unassigned."""
    effective = f"filter(segments, s -> {is_effective_on(date_expr, 's')})"
    return f"array_max(transform({effective}, s -> struct(s.effective_from, s.segment_id))).segment_id"


def staged_accounts(lake: Lake, before_restaging_of: date | None = None) -> DataFrame:
    """Return credit accounts with the ledger's events merged into their ``stage_events``."""
    accounts = lake.table("credit_accounts")
    events_table = lake.stored(STAGE_EVENTS)
    if not events_table.exists():
        return accounts
    event_struct = (
        "struct(stage_event_id, as_of_date, new_stage, reason_code, decided_by)"
    )
    ledger_events = (
        events_table.read()
        .filter(f"NOT as_of_date <=> {literal(before_restaging_of)}")
        .groupBy("account_id")
        .agg(expr(f"collect_list({event_struct}) AS appended"))
    )
    return accounts.join(ledger_events, "account_id", "left").selectExpr(
        "* EXCEPT (stage_events, appended)",
        "flatten(array_compact(array(stage_events, appended))) AS stage_events",
    )


def exposures_on(lake: Lake, as_of_date: date) -> DataFrame:
    """Return the exposures for a date, at most one per account."""
    return lake.table("exposures").filter(f"as_of_date = {literal(as_of_date)}")


def propose_stages(exposures: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join exposures to accounts and propose a stage and reason from arrears and write-offs."""
    staged = exposures.join(accounts, "account_id").selectExpr(
        "*",
        f"{stage_on('as_of_date')} AS current_stage",
        f"""CASE WHEN status = 'written_off' OR days_past_due >= {DEFAULT_DAYS} THEN 'S3'
                 WHEN days_past_due >= {STAGE_2_DAYS} THEN 'S2' ELSE 'S1' END AS proposed_stage""",
    )
    return staged.selectExpr(
        "*",
        "NOT current_stage <=> proposed_stage AS changed",
        f"""CASE WHEN current_stage = proposed_stage THEN NULL
                 WHEN days_past_due >= {DEFAULT_DAYS} THEN 'dpd90'
                 WHEN proposed_stage = 'S3' THEN 'write_off'
                 WHEN proposed_stage = 'S2' THEN 'dpd30'
                 WHEN current_stage IS NULL THEN 'initial' ELSE 'cure' END AS reason_code""",
    )


def restage(lake: Lake, reporting_date: date) -> DataFrame:
    """Append an event for each account that is not yet in its proposed stage.

    The returned proposals are relative to the stages before this date's restaging, so a rerun
    reports the same changes without appending duplicate events.
    """
    exposures = exposures_on(lake, reporting_date)
    proposals = propose_stages(
        exposures, staged_accounts(lake, before_restaging_of=reporting_date)
    )
    record_stage_changes(
        lake, propose_stages(exposures, staged_accounts(lake)), reporting_date
    )
    return proposals


def record_stage_changes(
    lake: Lake, proposals: DataFrame, as_of_date: date, detail: str = "NULL"
) -> None:
    """Append an event for each proposal that changes an account's stage on a date.

    Event IDs continue from the maximum across all accounts, in account ID order, so they are
    unique and deterministic on retry.
    """
    changes = proposals.filter("changed").selectExpr(
        "account_id",
        "as_of_date",
        "current_stage AS prev_stage",
        "proposed_stage AS new_stage",
        "reason_code",
        "'rule' AS decided_by",
        f"CAST({detail} AS array<string>) AS detail",
    )
    max_id_df = staged_accounts(lake).agg(
        expr("max(array_max(stage_events.stage_event_id))")
    )
    changes, (max_id,) = run_concurrently(
        lake.spark, partial(materialize, changes), max_id_df.first
    )
    _report_conflicts(lake, changes, as_of_date)
    ranked = with_totals_before(changes, [], ["account_id"], earlier=("sum", "1"))
    events = ranked.selectExpr("*", f"{max_id or 0} + earlier + 1 AS stage_event_id")
    lake.stored(STAGE_EVENTS).append(events)


def _report_conflicts(lake: Lake, changes: DataFrame, as_of_date: date) -> None:
    """Log and alert on changes that override a stage recorded by another run for the same date."""
    events_table = lake.stored(STAGE_EVENTS)
    if not events_table.exists():
        return
    same_day_events = events_table.read().filter(f"as_of_date = {literal(as_of_date)}")
    latest_events = same_day_events.groupBy("account_id").agg(
        *exprs(
            "max(stage_event_id) AS overruled_event_id",
            "max_by(reason_code, stage_event_id) AS overruled_reason_code",
        )
    )
    conflicts = changes.join(latest_events, "account_id")
    if count := conflicts.count():
        batch_id = f"staging-{as_of_date}-{events_table.version()}"
        lake.stored(STAGE_CONFLICTS).append(conflicts, batch_id)
        raise_alert(
            lake,
            batch_id,
            "Stages of one date were overruled",
            [str(as_of_date)],
            count,
        )


def ecl_stage_proposals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Classify each account at month end from arrears and write-offs, and record the changes."""
    return restage(Lake(spark, input_dir, output_dir), reporting_date).selectExpr(
        "account_id", "current_stage", "proposed_stage", "changed", "reason_code"
    )


def ecl_current_stage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's current stage, with one row per event on its latest event date."""
    accounts = staged_accounts(Lake(spark, input_dir, output_dir))
    events = with_computed(accounts, last_day="array_max(stage_events.as_of_date)")
    latest_events_expr = "inline(filter(stage_events, e -> e.as_of_date = last_day))"
    return events.selectExpr("account_id", latest_events_expr).selectExpr(
        "account_id",
        "stage_event_id",
        "as_of_date",
        "new_stage AS current_stage",
        "reason_code",
    )


def ecl_stage_transitions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a monthly stage transition matrix with event counts, account counts and shares."""
    timelines = staged_accounts(Lake(spark, input_dir, output_dir)).selectExpr(
        "account_id", f"sort_array({_STAGE_TIMELINE}) AS timeline"
    )
    transitions = timelines.selectExpr(
        "account_id",
        f"""inline(transform(timeline, (step, at) -> struct(
                {month_of("step.as_of_date")} AS month,
                coalesce(get(timeline, at - 1).new_stage, 'none') AS prev_stage,
                step.new_stage)))""",
    )
    transition_counts = transitions.groupBy("month", "prev_stage", "new_stage").agg(
        *exprs("count(*) AS events", "count(DISTINCT account_id) AS accounts")
    )
    return transition_counts.selectExpr(
        "*", "events / sum(events) OVER (PARTITION BY month, prev_stage) AS share"
    )
