"""Ingest fraud provider requests and responses, pairing them into one score per decision."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.documents import (
    number_at,
    string_at,
    strings_at,
    with_json_object,
)
from lendlake.operators.picks import MergeRule, Pick
from lendlake.plans.ingest.drop_folders import load_folder
from lendlake.plans.ingest.loading import Feed, load_feed
from lendlake.sources.lake import Lake
from lendlake.sources.landed_files import DropFolder
from lendlake.sources.store import TableSpec

# Column mappings for requests and responses, using each payload field's declared JSON type.
REQUEST_FIELDS = {
    "provider_request_ts": "received_at",
    "raw_req_object_id": "object_id",
    "phone_e164": string_at("payload", "$.phone"),
    "email_norm": string_at("payload", "$.email"),
    "provider_name": "provider_name",
}
RESPONSE_FIELDS = {
    "provider_response_ts": "received_at",
    "raw_res_object_id": "object_id",
    "score": number_at("payload", "$.score"),
    "risk_band": string_at("payload", "$.risk_band"),
    "reason_codes": strings_at("payload", "$.reason_codes"),
}

SCORE_COLUMNS = (
    "decision_id",
    "phone_e164",
    "email_norm",
    "provider_name",
    "provider_request_ts",
    "provider_response_ts",
    "score",
    "risk_band",
    "reason_codes",
    "raw_req_object_id",
    "raw_res_object_id",
)

# Risk bands and reason codes registered by the provider.
RISK_BANDS = ("low", "medium", "high", "block")
REASON_CODES = (
    "NEW_DEVICE",
    "FAST_REPEAT",
    "FAR_FROM_HOME",
    "YOUNG_MAILBOX",
    "SIM_CHANGED",
    "ODD_HOUR",
)


def parse_fraud_records(objects: DataFrame) -> DataFrame:
    """Return one record per request or response, with the other type's columns set to null.

    Merging the records by decision ID then pairs requests with responses without a join.
    """
    fields_by_source = {"fraud_req": REQUEST_FIELDS, "fraud_res": RESPONSE_FIELDS}
    return with_json_object(objects, "body", "payload").selectExpr(
        "object_id",
        "received_at",
        "0 AS position",
        """CASE WHEN external_id IS NULL THEN 'missing_decision_id'
                WHEN payload IS NULL THEN 'unreadable_body' END AS error""",
        "external_id AS decision_id",
        *(
            f"IF(source = '{source}', {value}, NULL) AS {column}"
            for source, fields in fields_by_source.items()
            for column, value in fields.items()
        ),
    )


def _unanswered_requests(calls: DataFrame) -> DataFrame:
    return calls.filter("provider_response_ts IS NULL").selectExpr(
        "raw_req_object_id AS object_id",
        "0 AS position",
        "'unanswered_request' AS error",
    )


FRAUD = Feed(
    name="fraud",
    sources=("fraud_req", "fraud_res"),
    parse=lambda lake, objects: parse_fraud_records(objects),
    table=TableSpec(
        "silver/fraud_scores",
        key=("decision_id",),
        merge=MergeRule(
            earliest=Pick(
                by=("provider_request_ts", "raw_req_object_id"),
                values=("phone_e164", "email_norm", "provider_name"),
            ),
            latest=Pick(
                by=("provider_response_ts", "raw_res_object_id"),
                values=("score", "risk_band", "reason_codes"),
            ),
        ),
    ),
    complete="provider_request_ts IS NOT NULL AND provider_response_ts IS NOT NULL",
    gaps=_unanswered_requests,
    raw_date_column="decision_date",
)


def fraud_score_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each decision's earliest fraud request with its latest response in the score table.

    An unpaired request or response is stored but hidden from consumers until the pair is complete.
    """
    return load_feed(Lake(spark, input_dir, output_dir), FRAUD).selectExpr(
        *SCORE_COLUMNS
    )


def fraud_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    provider_name: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Load ``decision_id=<id>/request*.json`` and ``response*.json`` files into the score table.

    If ``incremental``, a checkpoint tracks processed paths and overwritten files are not reloaded.
    """
    source_expr = "IF(path RLIKE '/request[^/]*$', 'fraud_req', 'fraud_res')"
    folder = DropFolder(
        spark, input_dir, "{request,response}*.json", source_expr, provider_name
    )
    lake = Lake(spark, input_dir, output_dir)
    return load_folder(lake, FRAUD, folder, incremental).selectExpr(*SCORE_COLUMNS)
