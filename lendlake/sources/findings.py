"""Log tables shared by checks and monitors. They store ids, counts and hashes, never PII."""

from pyspark.sql import DataFrame

from lendlake.functions.documents import to_json_text
from lendlake.functions.sql import literal, struct_of
from lendlake.sources.runs import new_run_id
from lendlake.sources.store import StoredTable, TableSpec

ANOMALY_LOG = TableSpec(
    "quality/anomalies",
    columns="""
        run_id string, logged_at timestamp, detector_id string, method string, severity string,
        observed_value double, baseline_value double, score double, details string""",
)
RECONCILIATION_LOG = TableSpec(
    "quality/reconciliations",
    columns="""
        run_id string, logged_at timestamp, check_name string, subject string, day date,
        left_metric double, right_metric double, discrepancy double, tolerance double,
        passed boolean, details string""",
)


def log_findings(
    log_table: StoredTable,
    findings_df: DataFrame,
    run_id: str | None = None,
    once_as: str | None = None,
    **columns: str,
) -> DataFrame:
    """Append findings to a log table and return the persisted rows to avoid recomputing them.

    ``columns`` maps the log's common columns to SQL expressions; ``details`` stores the full
    finding as JSON. When ``run_id`` is given, ``once_as`` is an idempotency key within that run.
    """
    entries_df = findings_df.selectExpr(
        f"{literal(run_id or new_run_id())} AS run_id",
        "current_timestamp() AS logged_at",
        *(f"{expr} AS {name}" for name, expr in columns.items()),
        f"{to_json_text(struct_of(findings_df.columns))} AS details",
    )
    schema = literal(findings_df.schema.simpleString())
    batch_id = run_id and once_as and f"{run_id}/{once_as}"
    return log_table.append(entries_df, batch_id).selectExpr(
        f"inline(array(from_json(details, {schema})))"
    )
