from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake import jobs
from lendlake.plans.provisions.expected_loss import (
    MOVEMENT_REPORTS,
    PARAMETER_ISSUES,
    PROVISIONS,
    PROVISION_REJECTS,
)
from lendlake.plans.provisions.staging import STAGE_CONFLICTS, STAGE_EVENTS
from lendlake.plans.quality.alerts import ALERTS
from tests.support import rows as r
from tests.support.compare import assert_same_rows, by, select_columns

RETAIL_SEGMENTS = [("retail", "2025-01-01", None)]
PERFORMING_STAGES = [("2025-01-31", "S1")]


@pytest.fixture(autouse=True)
def parameters(lake):
    entries = [
        r.pd_entry("retail", "S1", "0.02"),
        r.pd_entry("retail", "S2", "0.2", horizon=60),
        r.pd_entry("risky", "S1", "1.5"),
        r.lgd_entry("retail", "0.4"),
        *r.scenario("base", "0.6", "retail"),
        *r.scenario("downside", "0.4", "retail", "2", "1.25"),
    ]
    r.write_tables(lake.input_dir, reference_entries=entries)


def test_provision_run_is_idempotent_and_stores_inputs_and_rejects(
    lake, run, stored, crash_before
):
    r.write_tables(
        lake.input_dir,
        credit_accounts=[
            r.account("a", RETAIL_SEGMENTS, PERFORMING_STAGES),
            r.account("b", [], PERFORMING_STAGES),
        ],
        exposures=[r.exposure("a"), r.exposure("b")],
    )
    with crash_before(PROVISION_REJECTS):
        run(jobs.ecl_provision_run, run_id="first")
    run(jobs.ecl_provision_run, run_id="first")

    (provision,) = stored(PROVISIONS)
    metrics = [
        provision[name] for name in ("ead_used", "pd_used", "lgd_used", "ecl_amount")
    ]
    assert metrics == pytest.approx([1150, 0.028, 0.44, 14.72])
    assert dict(provision["scenario_weights"]) == {
        "base": Decimal("0.6"),
        "downside": Decimal("0.4"),
    }
    assert provision["pd_entry_id"] < provision["lgd_entry_id"]
    assert select_columns(stored(PROVISION_REJECTS), "account_id", "missing") == [
        {"account_id": "b", "missing": "segment"}
    ]


def test_staging_uses_days_past_due_and_appends_only_changes(lake, run, stored):
    arrears = {
        "29": 29,
        "30": 30,
        "89": 89,
        "90": 90,
        "written_off": 0,
        "cured": 0,
        "fresh": 0,
    }
    accounts = [
        *(
            r.account(name, RETAIL_SEGMENTS, PERFORMING_STAGES)
            for name in ("29", "30", "89", "90")
        ),
        r.account(
            "written_off", RETAIL_SEGMENTS, PERFORMING_STAGES, status="written_off"
        ),
        r.account("cured", RETAIL_SEGMENTS, [("2025-12-31", "S3")]),
        r.account("fresh", stage_events=None),
    ]
    exposures = [r.exposure(name, days_past_due=dpd) for name, dpd in arrears.items()]
    r.write_tables(
        lake.input_dir,
        credit_accounts=accounts,
        exposures=[*exposures, r.exposure("unknown")],
    )
    proposals = run(jobs.ecl_stage_proposals)
    assert {
        row["account_id"]: (row["proposed_stage"], row["reason_code"])
        for row in proposals
    } == {
        "29": ("S1", None),
        "30": ("S2", "dpd30"),
        "89": ("S2", "dpd30"),
        "90": ("S3", "dpd90"),
        "written_off": ("S3", "write_off"),
        "cured": ("S1", "cure"),
        "fresh": ("S1", "initial"),
    }
    assert_same_rows(run(jobs.ecl_stage_proposals), proposals)
    assert by("account_id", stored(STAGE_EVENTS)).keys() == {
        row["account_id"] for row in proposals if row["changed"]
    }
    assert {
        row["current_stage"]
        for row in run(jobs.ecl_current_stage)
        if row["account_id"] == "90"
    } == {"S3"}


def test_month_end_close_retry_does_not_duplicate_events_or_provisions(
    lake, run, stored, crash_before
):
    r.write_tables(
        lake.input_dir,
        credit_accounts=[r.account("a", RETAIL_SEGMENTS, PERFORMING_STAGES)],
        exposures=[r.exposure("a", days_past_due=45)],
    )
    with crash_before(PROVISIONS):
        run(jobs.ecl_month_end_close)
    assert len(stored(STAGE_EVENTS)) == 1
    (total,) = run(jobs.ecl_month_end_close)
    assert (total["stage"], total["restaged"], total["ecl_total"]) == (
        "S2",
        1,
        pytest.approx(147.2),
    )
    assert len(stored(STAGE_EVENTS)) == len(stored(PROVISIONS)) == 1
    assert select_columns(stored(PARAMETER_ISSUES), "kind", "value") == [
        {"kind": "pd", "value": Decimal("1.5")}
    ]


def test_movement_report_uses_one_run_per_month_and_sorts_largest_first(lake, run):
    november = [
        r.exposure("same", "2025-11-30"),
        r.exposure("gone", "2025-11-30", principal=9000),
    ]
    r.write_tables(
        lake.input_dir,
        credit_accounts=[
            r.account(name, RETAIL_SEGMENTS, PERFORMING_STAGES)
            for name in ("same", "gone", "new")
        ],
        exposures=[*november, r.exposure("same"), r.exposure("new")],
    )
    for run_id in ("draft", "final"):
        run(jobs.ecl_provision_run, reporting_date=r.day("2025-11-30"), run_id=run_id)
    movements = by("account_id", run(jobs.ecl_month_movement, previous_run_id="final"))
    assert movements["same"]["delta"] == 0
    files = sorted(Path(lake.output_dir, MOVEMENT_REPORTS.name).rglob("*.parquet"))
    assert [
        name for file in files for name in pq.read_table(file)["account_id"].to_pylist()
    ] == [
        "gone",
        "new",
        "same",
    ]
    with pytest.raises(ValueError, match="no provision run"):
        run(jobs.ecl_month_movement, run_id="never")


def test_early_warnings_propose_stages_and_limit_actions(lake, run):
    def make_bureau_fields(score):
        return {
            "inputs": f'{{"aecb": {{"bureau_score": {score}}}}}',
            "customer_key": "owner-slipping",
        }

    r.write_tables(
        lake.input_dir,
        credit_accounts=[
            *(
                r.account(name, RETAIL_SEGMENTS, PERFORMING_STAGES)
                for name in ("healthy", "in_arrears", "drawing")
            ),
            r.account(
                "regraded",
                [*RETAIL_SEGMENTS, ("risky", "2025-10-01", None)],
                PERFORMING_STAGES,
            ),
            r.account("slipping", RETAIL_SEGMENTS, PERFORMING_STAGES, decision_id="d1"),
        ],
        exposures=[
            *(
                r.exposure("healthy", as_of, dpd)
                for as_of, dpd in (
                    ("2025-06-30", 60),
                    ("2025-12-31", 0),
                    ("2026-01-31", 60),
                )
            ),
            r.exposure("in_arrears", days_past_due=30),
            r.exposure("drawing", "2025-11-30", principal=100, undrawn=900),
            r.exposure("drawing", principal=950, undrawn=50),
            r.exposure("regraded"),
            *(
                r.exposure("slipping", as_of, 8, undrawn=0)
                for as_of in ("2025-10-31", "2025-12-31")
            ),
        ],
        decision_snapshots=[
            r.snapshot("s1", "d1", "2025-01-15", **make_bureau_fields(700)),
            r.snapshot("s2", "d2", "2025-09-15", **make_bureau_fields(640)),
            r.snapshot("s3", "d3", "2026-01-01", **make_bureau_fields(800)),
        ],
    )
    flagged = by("account_id", run(jobs.early_warning_limit_actions))
    assert {
        name: (
            row["signs"],
            row["proposed_stage"],
            row["limit_action"],
            row["proposed_undrawn"],
        )
        for name, row in flagged.items()
    } == {
        "drawing": (["line_nearly_drawn"], "S1", "halve", 25),
        "regraded": (["pd_doubled"], "S2", "freeze", 0),
        "slipping": (["bureau_score_fell", "often_slightly_late"], "S2", "none", 0),
    }


def test_sicr_staging_is_idempotent_and_assigns_new_event_ids(
    lake, run, stored, crash_before
):
    accounts = [
        r.account(name, RETAIL_SEGMENTS, PERFORMING_STAGES)
        for name in ("arrears", "warned", "well")
    ]
    past_due = [
        r.exposure("warned", f"2025-{month}-30", dpd)
        for month, dpd in ((10, 40), (11, 5))
    ]
    year_end = [
        r.exposure(a["account_id"], days_past_due=dpd)
        for a, dpd in zip(accounts, (30, 5, 0), strict=True)
    ]
    r.write_tables(
        lake.input_dir, credit_accounts=accounts, exposures=past_due + year_end
    )
    with crash_before(PROVISIONS):
        run(jobs.ecl_sicr_staging)
    actual = {
        name: tuple(row.values())[2:]
        for name, row in by("account_id", run(jobs.ecl_sicr_staging)).items()
    }
    assert actual == {
        "arrears": (False, "S2", True, "dpd30", pytest.approx(147.2), 0),
        "warned": (
            True,
            "S2",
            True,
            "sicr",
            pytest.approx(147.2),
            pytest.approx(132.48),
        ),
        "well": (False, "S1", False, None, pytest.approx(14.72), 0),
    }
    last_id = accounts[-1]["stage_events"][0]["stage_event_id"]
    events = sorted(
        (e["stage_event_id"] - last_id, e["account_id"], e["detail"])
        for e in stored(STAGE_EVENTS)
    )
    assert events == [
        (1, "arrears", None),
        (2, "warned", ["recently_in_arrears", "often_slightly_late"]),
    ]
    assert len(stored(PROVISIONS)) == 3


def test_pd_backtest_counts_defaults_through_twelfth_month_end(lake, run):
    defaults = {
        "last_day": "2024-02-29",
        "too_late": "2024-03-01",
        "before": "2023-01-15",
    }
    history = ([("retail", "2023-01-01", None)], [("2023-01-01", "S1")])
    r.write_tables(
        lake.input_dir,
        credit_accounts=[r.account(name, *history) for name in (*defaults, "gone")],
        exposures=[
            *(r.exposure(name, "2023-02-28") for name in (*defaults, "gone")),
            *(
                r.exposure(name, default_date, 90)
                for name, default_date in defaults.items()
            ),
        ],
    )
    (cohort,) = run(jobs.ecl_pd_backtest)
    assert tuple(cohort.values())[3:] == (4, 1, 0.25, Decimal("0.02"), 12.5)


@pytest.mark.parametrize("heeding", [True, False])
def test_close_and_sicr_staging_agree_in_either_order_or_log_conflicts(
    lake, run, stored, heeding
):
    def get_stage_history():
        events = sorted(stored(STAGE_EVENTS), key=lambda event: event["stage_event_id"])
        return [event["new_stage"] for event in events]

    past_due = [
        r.exposure("a", f"2025-{month}-30", dpd) for month, dpd in ((10, 40), (11, 5))
    ]
    r.write_tables(
        lake.input_dir,
        credit_accounts=[r.account("a", RETAIL_SEGMENTS, PERFORMING_STAGES)],
        exposures=[*past_due, r.exposure("a", days_past_due=5)],
    )
    run(jobs.ecl_month_end_close, heed_warnings=heeding, run_id="early")
    run(jobs.ecl_sicr_staging)
    assert get_stage_history() == ["S2"]
    (total,) = run(jobs.ecl_month_end_close, heed_warnings=heeding)
    assert select_columns(run(jobs.ecl_sicr_staging), "new_stage") == [
        {"new_stage": "S2"}
    ]
    if heeding:
        assert (total["stage"], get_stage_history()) == ("S2", ["S2"])
        assert not lake.stored(ALERTS).exists()
    else:
        assert (total["stage"], get_stage_history()) == ("S1", ["S2", "S1", "S2"])
        assert by("overruled_reason_code", stored(STAGE_CONFLICTS)).keys() == {
            "sicr",
            "cure",
        }
        assert [alert["violations"] for alert in stored(ALERTS)] == [1, 1]
