import json
from pathlib import Path

import pytest

from lendlake import jobs
from lendlake.defaults import AS_OF
from lendlake.plans.marts.portfolio import PORTFOLIO_MART
from lendlake.plans.marts.scorecard import SCORECARD_MART
from lendlake.plans.quality.alerts import ALERTS
from lendlake.plans.quality.gate import RESULTS, RULE_REGISTRY
from lendlake.plans.quality.markers import MARKERS, roll_back_marker
from lendlake.plans.quality.publication import (
    HELD_DECISIONS,
    RELEASED_DECISIONS,
    RESTAMPED_DECISIONS,
    create_publishable_views,
)
from lendlake.plans.quality.rules import (
    MUST_PASS,
    MAX_TALLIED_IDS,
    WARN,
    Metric,
    Rule,
    Violations,
    evaluate,
    load_rules,
)
from lendlake.plans.quality.runs import RUNS
from lendlake.plans.quality.shipped import get_builtin_rules
from tests.support import rows as r
from tests.support.compare import assert_same_rows, by

NO_NEGATIVES_RULE = Rule(
    "no_negatives",
    MUST_PASS,
    "gold",
    sql_check="SELECT decision_id FROM decisions WHERE requested_amount < 0",
    targets=[{"table": "decisions"}],
)

RULE_FILES = {
    "rules.toml": """
        [[rules]]
        rule_id = "share"
        severity = "WARN"
        layer = "silver"
        sql_metric = "SELECT 0.03"
        threshold = { op = "lt", value = 0.05 }""",
    "rules.yml": """
        rules:
          - {rule_id: share, severity: WARN, layer: silver, sql_metric: SELECT 0.03,
             threshold: {op: lt, value: 0.05}}""",
}


def get_rule_outcomes(lake, rules):
    return {
        result.rule.rule_id: result.outcome for result in evaluate(lake, rules, AS_OF)
    }


@pytest.mark.parametrize("name", RULE_FILES)
def test_loads_rules_from_file(tmp_path, name):
    if name.endswith(".yml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(RULE_FILES[name])
    expected_rule = Rule(
        "share",
        WARN,
        "silver",
        sql_metric="SELECT 0.03",
        threshold_op="lt",
        threshold_value=0.05,
    )
    assert load_rules(tmp_path / name) == [expected_rule]


def test_rejects_file_with_invalid_rule(tmp_path):
    rule = {
        "rule_id": "both",
        "severity": WARN,
        "layer": "gold",
        "sql_check": "x",
        "sql_metric": "y",
    }
    (tmp_path / "rules.json").write_text(json.dumps({"rules": [rule]}))
    with pytest.raises(ValueError, match="both: needs exactly one"):
        load_rules(tmp_path / "rules.json")


def test_builtin_rules_are_valid_and_have_unique_ids():
    rules = get_builtin_rules()
    assert len({rule.rule_id for rule in rules}) == len(rules)
    assert not any(rule.defect() for rule in rules)


def test_threshold_operators_at_boundary(lake):
    metric = Metric(lambda lake: lake.spark.range(2), "count(*)")
    passes = {
        "eq": True,
        "ne": False,
        "lt": False,
        "lte": True,
        "gt": False,
        "gte": True,
    }
    rules = [
        Rule(op, WARN, "gold", measure=metric, threshold_op=op, threshold_value=2)
        for op in passes
    ]
    assert {
        op: outcome == "passed"
        for op, outcome in get_rule_outcomes(lake, rules).items()
    } == passes


def test_rules_on_same_source_share_scan_and_isolate_errors(lake):
    scans = []

    def read_source(lake):
        scans.append(lake)
        return lake.spark.range(5)

    rules = [
        Rule(predicate, WARN, "gold", measure=Violations(read_source, predicate, "id"))
        for predicate in ("id > 9", "id > 3")
    ]
    assert get_rule_outcomes(lake, rules) == {"id > 9": "passed", "id > 3": "failed"}
    assert len(scans) == 1
    broken = Rule(
        "broken", WARN, "gold", measure=Violations(read_source, "no_such_column", "id")
    )
    assert get_rule_outcomes(lake, [broken, rules[0]]) == {
        "broken": "error",
        "id > 9": "passed",
    }


def test_rule_is_cancelled_on_timeout(lake):
    slow_sql = "SELECT max(hash(id)) FROM range(0, 1000000000000000, 1, 1)"
    (result,) = evaluate(
        lake, [Rule("slow", MUST_PASS, "gold", sql_metric=slow_sql)], AS_OF, 1
    )
    assert (result.outcome, result.blocks) == ("error", True)


def test_sql_rules_are_read_only(lake, tmp_path):
    # Synthetic malicious rules.
    insert_clause = f"INSERT OVERWRITE DIRECTORY '{tmp_path}/written' USING parquet"
    statements = [
        f"{insert_clause} SELECT 1",
        f"WITH t AS (SELECT 1) {insert_clause} SELECT * FROM t",
        f"SELECT 1) {insert_clause} (SELECT 1",
        "SELECT 1; SET a = b",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.home')",
        "SELECT (SELECT IDENTIFIER('ref' || 'lect')('java.util.UUID', 'randomUUID'))",
        f"SELECT TRANSFORM(id) USING 'touch {tmp_path}/written' FROM range(1)",
        "SELECT '${spark.master}'",
        "SELECT raise_error('at run time') FROM range(1)",
        "decisions",
    ]
    rules = [Rule(sql, WARN, "gold", sql_check=sql) for sql in statements]
    assert get_rule_outcomes(lake, rules) == dict.fromkeys(statements, "error")
    assert not Path(tmp_path, "written").exists()
    assert not lake.spark.catalog.tableExists("decisions")


def test_sql_rules_can_reference_conformed_tables_and_as_of(lake):
    r.write_tables(
        lake.input_dir,
        bronze_objects=[
            r.screening("old"),
            r.screening("new", when="2025-06-30 17:00"),
        ],
    )
    recent_sql = (
        "SELECT count(*) FROM screenings WHERE screening_ts > :as_of - INTERVAL 2 HOURS"
    )
    rules = [
        Rule(
            "recent",
            WARN,
            "silver",
            sql_metric=recent_sql,
            threshold_op="eq",
            threshold_value=1,
        ),
        Rule("no_row", WARN, "silver", sql_metric="SELECT 5 FROM decisions"),
        Rule("two_rows", WARN, "silver", sql_metric="SELECT 0 FROM bronze_objects"),
    ]
    assert get_rule_outcomes(lake, rules) == {
        "recent": "passed",
        "no_row": "passed",
        "two_rows": "error",
    }


def test_marker_advances_only_after_passing_run_stores_results(
    lake, run, stored, crash_before
):
    rules = [
        NO_NEGATIVES_RULE,
        Rule("only_warns", WARN, "gold", sql_metric="SELECT 1"),
        Rule("invalid", WARN, "gold"),
        Rule(
            "elsewhere",
            MUST_PASS,
            "gold",
            sql_metric="SELECT 1",
            scope={"region": "north"},
        ),
        Rule("other_layer", MUST_PASS, "mart", sql_metric="SELECT 0"),
    ]
    options = {"rules": rules, "publish_layer": "gold", "scope": {"region": "south"}}
    run(jobs.dq_run_and_publish, **options)
    (marker,), (passing_run,) = stored(MARKERS), stored(RUNS)
    assert (marker["layer"], marker["last_green_run_id"]) == (
        "gold",
        passing_run["dq_run_id"],
    )
    targets = {row["rule_id"]: row["targets"] for row in stored(RULE_REGISTRY)}
    assert targets == {"no_negatives": [[("table", "decisions")]], "only_warns": []}
    with crash_before(RESULTS):
        run(jobs.dq_run_and_publish, **options)

    r.write_tables(
        lake.input_dir,
        decisions=[r.decision(f"negative-{n}", amount=-1) for n in range(99)],
    )
    assert {row["published"] for row in run(jobs.dq_run_and_publish, **options)} == {
        False
    }
    assert stored(MARKERS) == [marker]
    (failed,) = (row for row in stored(RESULTS) if row["violation_count"])
    assert (failed["violation_count"], len(failed["samples"])) == (99, 10)
    (alert,) = stored(ALERTS)
    assert alert["failed_rule_ids"] == ["no_negatives"]
    assert "negative-" not in str(alert)


def test_builtin_rule_samples_exclude_national_ids(lake, run, stored):
    r.write_tables(
        lake.input_dir,
        known_customers=[
            r.customer(key, emirates_id=r.make_national_id(1)) for key in "ab"
        ],
    )
    run(jobs.dq_uniqueness_rules)
    assert [row["samples"] for row in stored(RESULTS) if not row["passed"]] == [["a"]]


def test_alerts_list_failed_rules_once_per_run(lake, run, stored):
    failures = [
        r.rule_result(rule_id, False, violation_count=n)
        for rule_id, n in (("b", 2), ("a", None), ("b", 3))
    ]
    runs = [
        r.quality_run(
            "0123456789-red",
            "2025-06-01",
            *failures,
            r.rule_result("w", False, WARN, violation_count=9),
        ),
        r.quality_run("green", "2025-06-01", r.rule_result("w", False, WARN)),
        r.quality_run("crashed", "2025-06-01", status="failed") | {"results": None},
    ]
    r.write_tables(lake.input_dir, dq_runs=runs)
    (alert,) = run(jobs.dq_run_alerts)
    assert (alert["failed_rule_ids"], alert["violations"]) == (["a", "b"], 5)
    assert alert["subject"] == "Quality run 01234567: FAIL"
    assert "0123456789-red" in alert["message"]
    assert "a, b" in alert["message"]
    run(jobs.dq_run_alerts, include_passing=True)
    assert sorted(row["verdict"] for row in stored(ALERTS)) == [
        "FAIL",
        "INCOMPLETE",
        "PASS",
    ]


def test_views_reflect_current_publication_markers(lake, run):
    def publish(run_id, run_date):
        runs = [
            r.quality_run(f"{run_id}-{layer}", run_date, publish_layer=layer)
            for layer in ("gold", "mart")
        ]
        r.write_tables(lake.input_dir, dq_runs=runs)
        run(jobs.publication_markers)

    def read_views():
        decisions, portfolio = (lake.spark.table(view).collect() for view in views)
        return [row.decision_id for row in decisions], [
            row.decisions_total for row in portfolio
        ]

    r.write_tables(lake.input_dir, decisions=[r.decision("d1", dq_run_id="first-gold")])
    run(jobs.risk_portfolio_daily, dq_run_id="first-mart")
    views = create_publishable_views(lake.spark, lake.input_dir, lake.output_dir)
    assert read_views() == ([], [])
    publish("first", "2025-06-26")
    assert read_views() == (["d1"], [1])
    r.write_tables(
        lake.input_dir, decisions=[r.decision("d2", dq_run_id="second-gold")]
    )
    publish("second", "2025-06-27")
    run(jobs.risk_portfolio_daily)
    assert read_views() == (["d2"], [2])

    audit_args = {"by": "on-call", "at": r.at("2025-06-28")}
    with pytest.raises(ValueError, match="not a green run"):
        roll_back_marker(lake, "gold", "first-mart", **audit_args)
    with pytest.raises(ValueError, match="was not moved"):
        roll_back_marker(
            lake, "gold", "first-gold", by="on-call", at=r.at("2025-06-26")
        )
    roll_back_marker(lake, "gold", "first-gold", **audit_args)
    run(jobs.publication_markers)
    assert read_views() == (["d1"], [2])
    assert [row["decision_id"] for row in run(jobs.publishable_decisions)] == ["d1"]


def test_restamp_only_backfills_missing_dq_run_ids(lake, run, stored):
    decisions = [
        r.decision("kept", dq_run_id="unknown"),
        r.decision("due"),
        r.decision("late", "2025-06-29"),
    ]
    r.write_tables(
        lake.input_dir,
        decisions=decisions,
        dq_runs=[r.quality_run("green", "2025-06-26")],
    )
    for _ in range(2):
        run(jobs.decisions_restamp)
    restamped_df = lake.stored(RESTAMPED_DECISIONS).read()
    source_df = lake.table("decisions")
    assert dict(restamped_df.select("decision_id", "dq_run_id").collect()) == {
        "kept": "unknown",
        "due": "green",
        "late": None,
    }
    assert_same_rows(
        restamped_df.drop("dq_run_id", "action"), source_df.drop("dq_run_id")
    )


def test_held_rows_are_released_after_dq_run_passes(lake, run, stored):
    r.write_tables(
        lake.input_dir, decisions=[r.decision(name, dq_run_id=name) for name in "abc"]
    )
    for run_id, released_ids, held_ids in (("a", "a", "bc"), ("b", "ab", "c")):
        r.write_tables(lake.input_dir, dq_runs=[r.quality_run(run_id, "2025-06-26")])
        run(jobs.staged_rows_held)
        assert by("decision_id", stored(RELEASED_DECISIONS)).keys() == set(released_ids)
        assert by("decision_id", stored(HELD_DECISIONS)).keys() == set(held_ids)


def test_single_day_mart_rebuild_preserves_other_days(lake, run, stored):
    for batch, rebuild_day in (("first", None), ("late", r.day("2025-06-02"))):
        days = ("2025-06-01", "2025-06-02")
        r.write_tables(
            lake.input_dir,
            decisions=[r.decision(batch + day, day) for day in days],
            dq_runs=[
                r.quality_run(batch + day, day, r.rule_result("x", False))
                for day in days
            ],
        )
        run(jobs.risk_portfolio_daily, day=rebuild_day, dq_run_id=batch)
        run(jobs.dq_scorecard_daily, day=rebuild_day)
    portfolio = sorted(
        (row["as_of_date"].day, row["decisions_total"], row["dq_run_id"])
        for row in stored(PORTFOLIO_MART)
    )
    assert portfolio == [(1, 1, "first"), (2, 2, "late")]
    assert sorted(
        (row["as_of_date"].day, row["must_pass_failed"])
        for row in stored(SCORECARD_MART)
    ) == [(1, 1), (2, 2)]


def test_sql_rules_allow_trailing_comments_restrict_tables_and_pin_current_time(
    lake, tmp_path
):
    (tmp_path / "outside.txt").write_text("not for rules")
    lake.spark.range(1).createOrReplaceTempView("session_view")
    queries = {
        "comment": "select 0; -- fine\n /* ; */ ;",
        "quoted": "SELECT length('now(); -- x') - 11",
        "today": "SELECT abs(datediff(current_date, DATE '2025-06-30'))",
        "now": "SELECT int(NOW() != :as_of OR current_timestamp() != :as_of)",
        "path": f"SELECT count(*) FROM text.`{tmp_path}/outside.txt`",
        "nested_path": f"SELECT (SELECT count(*) FROM IDENTIFIER('text.`{tmp_path}/outside.txt`'))",
        "view": "SELECT count(*) FROM decisions, session_view",
    }
    rules = [
        Rule(name, MUST_PASS, "gold", sql_metric=sql) for name, sql in queries.items()
    ]
    assert {
        result.rule.rule_id: result.outcome for result in evaluate(lake, rules, AS_OF)
    } == {
        **dict.fromkeys(("comment", "quoted", "today", "now"), "passed"),
        **dict.fromkeys(("path", "nested_path", "view"), "error"),
    }


def test_ten_violations_yield_ten_samples_without_pii(lake):
    customers = [r.customer(f"c{n}", full_name_norm="private name") for n in range(10)]
    r.write_tables(lake.input_dir, known_customers=customers)
    rule = Rule(
        "everyone", MUST_PASS, "silver", sql_check="SELECT * FROM known_customers"
    )
    (result,) = evaluate(lake, [rule], AS_OF)
    assert by("customer_key", list(map(json.loads, result.samples))).keys() == {
        f"c{n}" for n in range(10)
    }
    assert "private" not in str(result.samples)


@pytest.mark.parametrize(
    ("distinct", "passes"),
    [
        (0, 1),
        (3, 1),
        (MAX_TALLIED_IDS, 1),
        (MAX_TALLIED_IDS + 1, 2),
        (5 * MAX_TALLIED_IDS, 2),
    ],
)
def test_samples_smallest_ids_and_rescans_only_at_high_cardinality(
    lake, distinct, passes
):
    ids_df = lake.spark.range(10_000).selectExpr("string(id) AS id")
    bucket_ids = [
        row.id for row in ids_df.filter("pmod(xxhash64(id), 10) = 0").take(distinct)
    ]
    violating_ids = [*bucket_ids, *bucket_ids[::2], None, None]
    records = [(row_id, True) for row_id in violating_ids] + [("", False), ("!", None)]
    records_read = lake.spark.sparkContext.accumulator(0)

    def count_record(record):
        records_read.add(1)
        return record

    rdd = lake.spark.sparkContext.parallelize(records, 3).map(count_record)
    measure = Violations(lambda _: rdd.toDF("id string, bad boolean"), "bad", "id")
    (result,) = evaluate(
        lake, [Rule("some", MUST_PASS, "gold", measure=measure)], AS_OF
    )
    assert (result.violation_count, result.samples) == (
        len(violating_ids),
        sorted(bucket_ids)[:10],
    )
    assert records_read.value == passes * len(records)


def test_storage_failure_is_raised_not_reported_as_rule_error(lake):
    Path(lake.input_dir, "decisions.parquet", "part-cut.parquet").write_text(
        "made-up junk"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        evaluate(
            lake, [Rule("any", MUST_PASS, "gold", sql_check="FROM decisions")], AS_OF
        )


def test_marker_is_not_stored_when_run_write_fails(lake, run, crash_before):
    with crash_before(RUNS):
        run(
            jobs.dq_run_and_publish,
            rules=[Rule("fine", MUST_PASS, "gold", sql_metric="SELECT 0")],
        )
    assert not lake.stored(MARKERS).exists()


def test_contract_violation_blocks_layer_in_builtin_rules_gate(lake, run, stored):
    r.write_tables(
        lake.input_dir,
        ingestion_runs=[
            r.ingestion_run(feed, "2025-06-30 01:00")
            for feed in ("aecb", "internal_profile")
        ],
        bronze_objects=[r.bureau_file("", when="2025-06-30 01:00")],
    )
    failed_rule_ids = [
        row["rule_id"]
        for row in run(jobs.dq_shipped_rules_gate)
        if row["outcome"] != "passed"
    ]
    assert failed_rule_ids == ["silver_aecb_batch_id_present"]
    assert "silver" not in by("layer", stored(MARKERS))
