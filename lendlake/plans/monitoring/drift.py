"""Drift monitors for feed schemas, enum values, score distributions and snapshot size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from lendlake.functions.documents import members_at, with_json_object
from lendlake.functions.sql import exprs, literal, literals, map_of
from lendlake.functions.times import day_of, month_of
from lendlake.operators.baselines import with_preceding_days
from lendlake.operators.distributions import drift_from_baseline, rolling_drift
from lendlake.plans.decisions.evidence import (
    PAYLOAD_JSON_FIELDS,
    VALID_FRAUD_SCORE,
    all_snapshots,
    signals_at_approval,
    with_signals,
)
from lendlake.plans.ingest.bureau import (
    BUREAU,
    DELINQUENCY_FLAGS,
    parse_bureau_files,
    flag_name,
)
from lendlake.plans.ingest.fraud import FRAUD, REASON_CODES, RISK_BANDS
from lendlake.plans.ingest.profiles import KYC_STATUSES, PROFILES
from lendlake.plans.ingest.screenings import SCREENING_STATUSES, SCREENINGS
from lendlake.plans.schemas.validation import JSON_FEEDS
from lendlake.sources.findings import ANOMALY_LOG, log_findings
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

REGISTERED_VALUES = {
    "aml_status": SCREENING_STATUSES,
    "risk_band": RISK_BANDS,
    "reason_code": REASON_CODES,
    "kyc_status": KYC_STATUSES,
}

SCORE_FEATURES = ("fraud_score", "bureau_score")
PSI_BIN_EDGES = range(100, 1000, 100)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def schema_drift_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log a warning for each vendor payload field that is not in a registered schema."""
    lake = Lake(spark, input_dir, output_dir)
    payloads = lake.table("bronze_objects").filter(
        f"source IN ({literals(JSON_FEEDS)})"
    )
    json_fields = with_json_object(payloads, "body", "payload").selectExpr(
        "source", "received_at", f"explode(map_keys({members_at('payload')})) AS field"
    )
    flags = f"transform(array_distinct(flatten(subjects.flags)), flag -> {flag_name('flag')})"
    xml_fields = parse_bureau_files(BUREAU.objects(lake)).selectExpr(
        literal(BUREAU.name),
        "received_at",
        f"explode(array_except({flags}, array({literals(DELINQUENCY_FLAGS)})))",
    )
    observed_fields = (
        json_fields.union(xml_fields)
        .groupBy("source", "field")
        .agg(
            *exprs(
                "count(*) AS objects",
                "min(received_at) AS first_seen",
                "max(received_at) AS last_seen",
            )
        )
    )

    feed_by_source = map_of({source: feed for feed, source in JSON_FEEDS.items()})
    schemas = with_json_object(
        lake.catalogue.entries("feed_schema"), "json_schema", "schema"
    )
    registered_fields = schemas.selectExpr(
        f"{feed_by_source}[source] AS source",
        f"explode(map_keys({members_at('schema', '$.properties')})) AS field",
    )
    return log_findings(
        lake.stored(ANOMALY_LOG),
        observed_fields.join(registered_fields, ["source", "field"], "left_anti"),
        detector_id="concat(source, '.', field)",
        method="'schema_drift'",
        severity="'warn'",
        observed_value="objects",
    )


def enum_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values of enum fields, map unregistered ones to ``unknown`` and log warnings."""
    lake = Lake(spark, input_dir, output_dir)
    fraud_values = FRAUD.conformed(lake, "risk_band", "reason_codes").selectExpr(
        "posexplode(concat(array(risk_band), coalesce(reason_codes, array()))) AS (at, value)"
    )
    values = (
        fraud_values.selectExpr(
            "IF(at = 0, 'risk_band', 'reason_code') AS field", "value"
        )
        .union(
            SCREENINGS.conformed(lake, "status").selectExpr("'aml_status'", "status")
        )
        .union(
            PROFILES.conformed(lake, "kyc_status").selectExpr(
                "'kyc_status'", "kyc_status"
            )
        )
    )
    counts = materialize(
        values.filter("value IS NOT NULL").groupBy("field", "value").count()
    )
    # Safe to broadcast: one row for each of the four fields, regardless of their cardinality.
    totals = broadcast(counts.groupBy("field").agg(expr("sum(count) AS total")))
    is_registered = " OR ".join(
        f"field = {literal(field)} AND value IN ({literals(allowed)})"
        for field, allowed in REGISTERED_VALUES.items()
    )
    report = counts.join(totals, "field").selectExpr(
        "field",
        "value",
        "count AS occurrences",
        "count / total AS share",
        f"NOT ({is_registered}) AS drifted",
        f"IF({is_registered}, value, 'unknown') AS mapped_to",
    )
    log_findings(
        lake.stored(ANOMALY_LOG),
        counts.filter(f"NOT ({is_registered})"),
        detector_id="field",
        method="'enum_drift'",
        severity="'warn'",
        observed_value="count",
    )
    return report


def input_distribution_shift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    baseline_month: str = "2025-03",
) -> DataFrame:
    """Measure the drift in decision input scores from a baseline month to each later month.

    ``ks`` is the exact Kolmogorov-Smirnov distance and ``psi`` the population stability index over
    bins of 100 points.
    """
    snapshots = all_snapshots(Lake(spark, input_dir, output_dir)).selectExpr(
        "inputs", f"{month_of(day_of('snapshot_ts'))} AS period"
    )
    scores = (
        with_signals(snapshots.filter(f"period >= {literal(baseline_month)}"))
        .unpivot("period", list(SCORE_FEATURES), "feature", "value")
        .filter("value IS NOT NULL")
    )
    shifts = drift_from_baseline(scores, baseline_month, PSI_BIN_EDGES)
    return shifts.withColumnRenamed("period", "month")


def correlated_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    baseline_days: int = 28,
    warn_from_psi: float = 0.25,
    run_id: str | None = None,
) -> DataFrame:
    """Detect joint drift in approvals and fraud scores, and page if both rise during the drift.

    Each metric can look normal alone while approvals shift to riskier applicants. ``joint_psi`` is
    the population stability index over approval outcome crossed with 100-point score bins, against
    the preceding days that have decisions. Every day is logged, once per ``run_id``.
    """
    lake = Lake(spark, input_dir, output_dir)
    scores = signals_at_approval(all_snapshots(lake), "fraud_score")
    score_bin = " + ".join(f"int(fraud_score >= {edge})" for edge in PSI_BIN_EDGES)
    scored = lake.table("decisions").join(scores, "decision_id")
    binned = scored.filter(f"{VALID_FRAUD_SCORE} IS NOT NULL").selectExpr(
        f"{day_of('requested_at')} AS day",
        "fraud_score",
        "int(decision_status = 'approved') AS approved",
        f"2 * ({score_bin}) + approved AS cell",
    )
    n_cells = 2 * (len(PSI_BIN_EDGES) + 1)
    means = {"approval_rate": "approved", "mean_score": "fraud_score"}
    shifts = rolling_drift(
        binned, "day", "cell", n_cells, baseline_days, **means
    ).selectExpr(
        "day",
        "n",
        *means,
        "round(approval_rate - base_approval_rate, 6) AS approval_shift",
        "round(mean_score - base_mean_score, 6) AS score_shift",
        "psi AS joint_psi",
        f"""CASE WHEN (psi >= {literal(warn_from_psi)}) IS NOT TRUE THEN 'info'
                 WHEN approval_shift > 0 AND score_shift > 0 THEN 'page'
                 ELSE 'warn' END AS severity""",
    )
    return log_findings(
        lake.stored(ANOMALY_LOG),
        shifts,
        run_id,
        once_as="correlated_drift",
        detector_id="'approvals_by_fraud_score'",
        method="'joint_psi'",
        severity="severity",
        observed_value="approval_rate",
        baseline_value="approval_rate - approval_shift",
        score="joint_psi",
    )


def model_version_shrinkage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag days with fewer rule-set versions in use than the day before, e.g. after a rollback."""
    daily = (
        all_snapshots(Lake(spark, input_dir, output_dir))
        .groupBy(expr(f"{day_of('snapshot_ts')} AS day"))
        .agg(expr("sort_array(collect_set(model_rule_version)) AS versions"))
    )
    return with_preceding_days(daily, "day", "versions", 1).selectExpr(
        "day",
        "versions",
        "array_except(flatten(preceding), versions) AS dropped",
        "size(versions) < size(flatten(preceding)) AS shrank",
    )


def snapshot_size_p99(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limit_bytes: int = 65_536,
) -> DataFrame:
    """Flag days whose p99 snapshot size exceeds the limit, which can happen as schemas grow."""
    size = " + ".join(
        f"bigint(octet_length({column}))" for column in PAYLOAD_JSON_FIELDS
    )
    sizes = all_snapshots(Lake(spark, input_dir, output_dir)).selectExpr(
        f"{day_of('snapshot_ts')} AS day", f"{size} AS size"
    )
    daily = sizes.groupBy("day").agg(
        *exprs(
            "count(*) AS snapshots",
            "max(size) AS max_bytes",
            f"count_if(size > {literal(limit_bytes)}) AS oversized",
            f"approx_percentile(size, 0.99, {PERCENTILE_ACCURACY}) AS p99_bytes",
        )
    )
    return daily.selectExpr("*", f"p99_bytes > {literal(limit_bytes)} AS warn")
