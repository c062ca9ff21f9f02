"""Conformed inputs for each decision: availability at request time and latest values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.functions.identifiers import with_normalized_name
from lendlake.functions.sql import struct_of
from lendlake.functions.times import day_of
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import asof_join
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.session import run_concurrently
from lendlake.sources.catalogue import Catalogue
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

PERSON_KEY = ("full_name_norm", "dob")
REQUEST_COLUMNS = (
    "decision_id",
    "customer_key",
    "product_type",
    "product_id",
    "requested_amount",
    "requested_at",
)
EVIDENCE_DETAILS = {
    "fraud": (
        "provider_name",
        "reason_codes",
        "provider_response_ts",
        "raw_req_object_id",
        "raw_res_object_id",
    ),
    "report": ("delinquency_flags", "raw_object_id"),
    "screening": ("match_details", "raw_object_id"),
    "profile": ("effective_ts", "raw_object_id"),
}
DEFAULT_BUREAU_FRESH_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def with_product(decisions: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add the ``product`` struct: the catalogue entry effective on the request date."""
    products = catalogue.entries("product")
    return catalogue.with_entry(
        decisions, "product", products, ["product_id"], day_of("requested_at")
    )


def with_latest_report(
    customers: DataFrame, lake: Lake, *extra_fields: str
) -> DataFrame:
    """Add the ``report`` struct: the latest bureau report for each row's Emirates ID."""
    fields = ("report_ts", "bureau_batch_id", "bureau_score", *extra_fields)
    reports = BUREAU.conformed(lake, "emirates_id", *fields)
    latest = reports.groupBy("emirates_id").agg(
        expr(f"max({struct_of(fields)}) AS report")
    )
    return lookup_join(customers, latest, ["emirates_id"])


def with_latest_screening(
    customers: DataFrame, lake: Lake, *extra_fields: str
) -> DataFrame:
    """Add the ``screening`` struct: the latest screening for each row's name and date of birth."""
    fields = ("screening_ts", "aml_event_id", "status", *extra_fields)
    screenings = with_normalized_name(
        SCREENINGS.conformed(lake, "full_name", "dob", *fields)
    )
    latest = screenings.groupBy(*PERSON_KEY).agg(
        expr(f"max({struct_of(fields)}) AS screening")
    )
    return lookup_join(customers, latest, PERSON_KEY)


def with_latest_inputs(
    decisions: DataFrame, lake: Lake, as_evidence: bool = False
) -> DataFrame:
    """Add ``customer_known`` and the structs ``fraud``, ``report``, ``screening`` and ``profile``.

    Customer-level inputs are combined first, so they need only one join to the decisions.
    ``as_evidence`` includes the extra fields and raw object IDs that a snapshot needs. It also
    filters to the customers in ``decisions``, since few decisions need a snapshot.
    """
    extra_fields = (
        EVIDENCE_DETAILS if as_evidence else dict.fromkeys(EVIDENCE_DETAILS, ())
    )
    scores = FRAUD.conformed(
        lake, "decision_id", "score", "risk_band", *extra_fields["fraud"]
    )
    profiles = PROFILES.conformed(
        lake, "internal_uuid", "kyc_status", *extra_fields["profile"]
    )
    customers = lake.table("known_customers")
    if as_evidence:
        customers = customers.join(
            decisions.select("customer_key").distinct(), "customer_key"
        )
    customers = with_latest_report(customers, lake, *extra_fields["report"])
    customers = lookup_join(
        with_latest_screening(customers, lake, *extra_fields["screening"]),
        profiles.selectExpr("internal_uuid", "struct(*) AS profile"),
        ["internal_uuid"],
    ).selectExpr(
        "customer_key", "true AS customer_known", "report", "screening", "profile"
    )
    fraud = scores.selectExpr("decision_id", "struct(*) AS fraud")
    return lookup_join(
        decisions.join(fraud, "decision_id", "left"), customers, ["customer_key"]
    )


def decision_inputs_latest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each decision's fraud score and latest bureau report, screening and profile."""
    lake = Lake(spark, input_dir, output_dir)
    return with_latest_inputs(lake.table("decisions"), lake).selectExpr(
        "decision_id",
        "fraud.score AS fraud_score",
        "fraud.risk_band",
        "report.bureau_batch_id",
        "report.bureau_score",
        "report.report_ts",
        "screening.aml_event_id",
        "screening.status AS aml_status",
        "profile.internal_uuid",
        "profile.kyc_status",
    )


def with_availability(decisions: DataFrame, lake: Lake) -> DataFrame:
    """Return the request columns with flags for the inputs available at request time."""
    requests = decisions.selectExpr(*REQUEST_COLUMNS)
    first_screenings = (
        with_normalized_name(
            SCREENINGS.conformed(lake, "full_name", "dob", "screening_ts")
        )
        .groupBy(*PERSON_KEY)
        .agg(expr("min(screening_ts) AS first_screened_at"))
    )
    profile_flags = PROFILES.conformed(lake, "internal_uuid").selectExpr(
        "*", "true AS profiled"
    )
    score_flags = FRAUD.conformed(lake, "decision_id").selectExpr("*", "true AS scored")
    customers = lake.table("known_customers")
    enriched_customers = lookup_join(
        lookup_join(customers, first_screenings, PERSON_KEY),
        profile_flags,
        ["internal_uuid"],
    )

    customer_attrs = enriched_customers.select(
        "customer_key", "emirates_id", "first_screened_at", "profiled"
    )
    enriched_requests = lookup_join(
        requests.join(score_flags, "decision_id", "left"),
        customer_attrs,
        ["customer_key"],
    )
    reports = BUREAU.conformed(lake, "emirates_id", "report_ts", "bureau_batch_id")
    requests_with_report = asof_join(
        *run_concurrently(
            lake.spark,
            partial(materialize, enriched_requests),
            partial(materialize, reports),
        ),
        on=["emirates_id"],
        row_id="decision_id",
        row_time="requested_at",
        mark_time="report_ts",
    )

    fresh_days = f"coalesce(product.bureau_fresh_days, {DEFAULT_BUREAU_FRESH_DAYS})"
    report_age = "unix_micros(requested_at) - unix_micros(report_ts)"
    return with_product(requests_with_report, lake.catalogue).selectExpr(
        *REQUEST_COLUMNS,
        "report_ts IS NOT NULL AS bureau_present",
        f"({report_age} <= {fresh_days} * {MICROS_PER_DAY}BD) IS TRUE AS bureau_fresh",
        "scored IS TRUE AS fraud_present",
        "(first_screened_at <= requested_at) IS TRUE AS aml_present",
        "profiled IS TRUE AS internal_present",
    )


def decision_input_availability(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each decision's input availability and bureau report freshness at request time."""
    lake = Lake(spark, input_dir, output_dir)
    return with_availability(lake.table("decisions"), lake).selectExpr(
        "decision_id",
        "bureau_present",
        "bureau_fresh",
        "fraud_present",
        "aml_present",
        "internal_present",
    )
