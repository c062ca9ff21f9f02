import inspect

import pytest

from lendlake import jobs
from lendlake.cli import build_parser, main
from lendlake.plans.decisions.policy import POLICIES
from lendlake.plans.marts.features import FEATURE_MART
from lendlake.plans.marts.portfolio import PORTFOLIO_MART
from lendlake.plans.quality.markers import MARKERS
from tests.support import rows as r
from tests.support.compare import by, select_columns


def test_flow_resumes_after_crash_and_failed_dq_gate_blocks_marts(
    lake, run, stored, crash_before
):
    r.write_tables(
        lake.input_dir,
        bronze_objects=[
            r.bureau_file("B1", r.subject("p1"), r.subject("p2")),
            r.fraud_request("d1"),
            r.fraud_response("d1"),
            r.screening("e1"),
            r.profile_file("2025-06-25", r.profile_line(1)),
        ],
        known_customers=[r.customer("c1", emirates_id="p1")],
        identity_observations=[r.observation(n, emirates_id="p1") for n in range(3)],
        decisions=[r.decision("d1", customer_key="c1")],
        reference_entries=[
            r.dq_rule_entry(
                "sane", sql_check="SELECT 1 FROM decisions WHERE requested_amount < 0"
            )
        ],
    )
    with crash_before(POLICIES):
        run(jobs.feeds_to_marts_run)
    report = by("position", run(jobs.feeds_to_marts_run))
    assert [report[n]["rows_stored"] for n in range(1, 13)] == [
        2,
        1,
        1,
        1,
        5,
        3,
        1,
        1,
        1,
        1,
        0,
        1,
    ]
    assert {row["status"] for row in report.values()} == {"done"}
    status_counts_df = (
        lake.runs.read().filter("trigger_type = 'flow'").groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {"SUCCEEDED": 12, "FAILED": 1}
    published = [stored(table) for table in (MARKERS, PORTFOLIO_MART, FEATURE_MART)]
    (marker,), (portfolio,), (features,) = published
    assert (
        marker["last_green_run_id"] == portfolio["dq_run_id"] == features["dq_run_id"]
    )

    r.write_tables(lake.input_dir, decisions=[r.decision("d2", amount=-1)])
    next_day_report = run(jobs.feeds_to_marts_run, as_of=r.at("2025-07-01 18:00"))
    assert [row["position"] for row in next_day_report if row["status"] == "held"] == [
        10,
        11,
        12,
    ]
    assert [
        stored(table) for table in (MARKERS, PORTFOLIO_MART, FEATURE_MART)
    ] == published


def test_reconciled_gate_blocks_marts_on_failure_in_another_layer(lake, run):
    dq_rule = r.dq_rule_entry("healthy", sql_metric="SELECT 0")
    r.write_tables(
        lake.input_dir, decisions=[r.decision("uncopied")], reference_entries=[dq_rule]
    )
    report = by("job", run(jobs.feeds_to_marts_run, reconciled=True))
    assert report["reconciled_publish_gate"]["status"] == "done"
    assert report["risk_portfolio_daily"]["status"] == "held"
    assert not lake.stored(PORTFOLIO_MART).exists()


def test_cli_runs_job_with_typed_options(lake, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    r.write_tables(
        lake.input_dir,
        decisions=[r.decision("a", "2025-06-01"), r.decision("b", "2025-06-02")],
    )
    result_path = str(tmp_path / "result")
    main(
        [
            "risk_portfolio_daily",
            "--input-dir",
            lake.input_dir,
            "--day",
            "2025-06-02",
            "--save-to",
            result_path,
        ]
    )
    assert select_columns(lake.spark.read.parquet(result_path), "as_of_date") == [
        {"as_of_date": r.day("2025-06-02")}
    ]


@pytest.mark.parametrize("name", jobs.__all__)
def test_cli_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    assert inspect.getdoc(getattr(jobs, name)).split()[0] in capsys.readouterr().out
