"""Reconciliation of the input values recorded in snapshots against the silver tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.documents import (
    members_at,
    number_at,
    string_at,
    with_json_object,
)
from lendlake.functions.sql import exprs, labels_where, literal, struct_of
from lendlake.functions.times import DateRange, parse_timestamp
from lendlake.operators.joins import lookup_join
from lendlake.plans.decisions.evidence import all_snapshots
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.loading import Feed
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.sources.findings import RECONCILIATION_LOG, log_findings
from lendlake.sources.folders import materialize, create_small_df
from lendlake.sources.lake import Lake


@dataclass(frozen=True)
class SnapshotInputSpec:
    """Mapping from one feed's inputs in a snapshot's parsed ``doc`` to its silver table.

    ``key`` defines the join key. ``fields`` pairs each snapshot expression with the silver column
    it must match.
    """

    feed: Feed
    key: Mapping[str, str]
    fields: Mapping[str, tuple[str, str]]

    def extracted(self) -> str:
        """Return SQL for a struct of the feed's inputs, aliased to its name and null if absent."""
        field_exprs = {
            **self.key,
            **{name: expr for name, (expr, _) in self.fields.items()},
        }
        struct_expr = struct_of(
            f"{expr} AS {name}" for name, expr in field_exprs.items()
        )
        return f"nvl2({members_at('doc', f'$.{self.feed.name}')}, {struct_expr}, NULL) {self.feed.name}"

    def verdicts(self, snapshot_inputs: DataFrame, lake: Lake) -> DataFrame:
        columns = ("received_at", *(column for _, column in self.fields.values()))
        silver = self.feed.conformed(lake, *self.key, *columns)
        feed_inputs = snapshot_inputs.filter(f"{self.feed.name} IS NOT NULL")
        joined = lookup_join(
            feed_inputs.select("snapshot_id", "snapshot_ts", f"{self.feed.name}.*"),
            silver.selectExpr(*self.key, f"{struct_of(columns)} AS silver"),
            list(self.key),
        )
        mismatch_exprs = {
            name: f"silver IS NOT NULL AND NOT {name} <=> silver.{column}"
            for name, (_, column) in sorted(self.fields.items())
        }
        return joined.selectExpr(
            "*", f"{labels_where(mismatch_exprs)} AS differing"
        ).selectExpr(
            "snapshot_id",
            f"{literal(self.feed.name)} AS source",
            "differing",
            """CASE WHEN silver IS NULL THEN 'missing_in_silver'
                    WHEN size(differing) = 0 THEN 'agrees'
                    WHEN silver.received_at > snapshot_ts THEN 'updated_since'
                    ELSE 'differs' END AS verdict""",
        )


def _text(path: str) -> str:
    return string_at("doc", f"$.{path}")


SNAPSHOT_INPUT_SPECS = (
    SnapshotInputSpec(
        BUREAU,
        key={
            "emirates_id": "emirates_id",
            "bureau_batch_id": _text("aecb.bureau_batch_id"),
        },
        fields={
            "bureau_score": (number_at("doc", "$.aecb.bureau_score"), "bureau_score"),
            "report_ts": (parse_timestamp(_text("aecb.report_ts")), "report_ts"),
        },
    ),
    SnapshotInputSpec(
        SCREENINGS,
        key={"aml_event_id": _text("aml.aml_event_id")},
        fields={
            "status": (_text("aml.status"), "status"),
            "screening_ts": (
                parse_timestamp(_text("aml.screening_ts")),
                "screening_ts",
            ),
        },
    ),
    SnapshotInputSpec(
        PROFILES,
        key={"internal_uuid": f"lower({_text('internal_profile.internal_uuid')})"},
        fields={
            "kyc_status": (_text("internal_profile.kyc_status"), "kyc_status"),
            "updated_at": (
                parse_timestamp(_text("internal_profile.updated_at")),
                "effective_ts",
            ),
        },
    ),
)


def snapshot_input_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Check the bureau, screening and profile values in each snapshot against the silver rows.

    A row redelivered after the snapshot may legitimately differ and is marked ``updated_since``.
    Counts are logged per source. A source fails on any missing silver row or other mismatch.
    """
    lake = Lake(spark, input_dir, output_dir)
    snapshots = all_snapshots(lake).filter(DateRange(since, until).hold("snapshot_ts"))
    national_ids = lake.table("known_customers").select("customer_key", "emirates_id")
    enriched_snapshots = lookup_join(snapshots, national_ids, ["customer_key"])
    snapshot_inputs = materialize(
        with_json_object(enriched_snapshots, "inputs", "doc").selectExpr(
            "snapshot_id",
            "snapshot_ts",
            *(spec.extracted() for spec in SNAPSHOT_INPUT_SPECS),
        )
    )
    results = materialize(
        reduce(
            DataFrame.union,
            (spec.verdicts(snapshot_inputs, lake) for spec in SNAPSHOT_INPUT_SPECS),
        )
    )

    sources = create_small_df(
        spark,
        ({"source": spec.feed.name} for spec in SNAPSHOT_INPUT_SPECS),
        "source string",
    )
    totals = (
        results.unionByName(sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *exprs(
                "count(verdict) AS claims",
                "count_if(verdict = 'updated_since') AS updated_since",
                "count_if(verdict IN ('missing_in_silver', 'differs')) AS unsupported",
            )
        )
    )
    log_findings(
        lake.stored(RECONCILIATION_LOG),
        totals,
        check_name="'snapshot_inputs'",
        subject="source",
        left_metric="claims",
        right_metric="claims - unsupported",
        discrepancy="unsupported",
        tolerance="0",
        passed="unsupported = 0",
    )
    return results
