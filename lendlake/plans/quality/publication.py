"""Expose to consumers only the rows stamped by a green quality run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from lendlake.functions.sql import exprs, struct_of
from lendlake.functions.times import day_of
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import asof_join
from lendlake.plans.marts.portfolio import PORTFOLIO_MART
from lendlake.plans.quality.markers import MARKER_ORDER, MARKERS, latest_green_markers
from lendlake.plans.quality.runs import all_runs, green_runs
from lendlake.plans.quality.stamps import (
    STAMPED_DECISIONS,
    read_stamped_decisions,
    store_stamped_decisions,
)
from lendlake.session import run_concurrently
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

RESTAMPED_DECISIONS = TableSpec("gold/restamped_decisions")
RELEASED_DECISIONS = TableSpec("warehouse/released_decisions", key=("decision_id",))
HELD_DECISIONS = TableSpec("warehouse/held_decisions")


def publishable_decisions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return only the decisions stamped by the gold layer's latest green run."""
    lake = Lake(spark, input_dir, output_dir)
    markers = latest_green_markers(lake.table("dq_runs"))
    if (markers_table := lake.stored(MARKERS)).exists():
        markers = MARKERS.merge.apply(
            markers.unionByName(markers_table.read()), MARKERS.key
        )
    gold_marker = markers.filter("layer = 'gold'").withColumnRenamed(
        "last_green_run_id", "dq_run_id"
    )
    published_df = read_stamped_decisions(lake).join(
        broadcast(gold_marker), "dq_run_id"
    )
    return published_df.selectExpr(
        "decision_id",
        "product_type",
        "requested_amount",
        "requested_at",
        "decision_status",
        "dq_run_id",
        "last_green_at",
    )


def create_publishable_views(
    spark: SparkSession, input_dir: str, output_dir: str
) -> list[str]:
    """Create temporary views that resolve the stored markers at query time, and return their names.

    ``publishable_decisions`` filters both input and stored decisions by the gold marker. If the
    portfolio mart exists, ``publishable_risk_portfolio`` filters it by the mart marker.
    """
    lake = Lake(spark, input_dir, output_dir)
    markers_table, stamped_table, mart_table = map(
        lake.stored, (MARKERS, STAMPED_DECISIONS, PORTFOLIO_MART)
    )
    if not markers_table.exists():
        markers_table.upsert(latest_green_markers(lake.table("dq_runs")))
    if not stamped_table.exists():
        stamped_table.append(lake.table("decisions").limit(0))

    def build_published_sql(layer: str, source_sql: str, columns: str = "*") -> str:
        """Filter by the layer's marker in a scalar subquery, so the scan prunes other runs' files."""
        marker_template = f"""
            (SELECT max({struct_of(MARKER_ORDER)}).{{}} FROM markers WHERE layer = '{layer}')"""
        return f"""
            SELECT {columns}, {marker_template.format("last_green_at")} AS last_green_at FROM ({source_sql})
            WHERE dq_run_id = {marker_template.format("last_green_run_id")}"""

    input_sql = f"SELECT * FROM parquet.`{lake.input_dir}/decisions.parquet`"
    columns = ", ".join(lake.table("decisions").columns)
    decision_queries = (
        build_published_sql("gold", sql, columns)
        for sql in (input_sql, stamped_table.live_sql())
    )
    views = {"publishable_decisions": " UNION ALL ".join(decision_queries)}
    if mart_table.exists():
        latest_write_id = (
            f"max(write_id) OVER (PARTITION BY {', '.join(PORTFOLIO_MART.key)})"
        )
        views["publishable_risk_portfolio"] = f"""
            SELECT * EXCEPT (write_id, newest)
            FROM (SELECT *, {latest_write_id} AS newest FROM ({build_published_sql("mart", mart_table.live_sql())}))
            WHERE write_id = newest"""
    for name, view_sql in views.items():
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY VIEW {name} AS
            WITH markers AS ({markers_table.live_sql()}) {view_sql}""")
    return list(views)


def decisions_restamp(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill run IDs missing after a crash, using the first green run after each row's creation.

    The stored table is replaced atomically, then the new stamps are made available to consumers.
    """
    lake = Lake(spark, input_dir, output_dir)
    decisions = lake.table("decisions")
    backfilled_df = asof_join(
        decisions.filter("dq_run_id IS NULL").drop("dq_run_id"),
        green_runs(all_runs(lake), "gold"),
        on=[],
        row_id="decision_id",
        row_time="created_at",
        mark_time="executed_at",
        forward=True,
    ).selectExpr(
        *decisions.columns, "IF(dq_run_id IS NULL, 'waiting', 'stamped') AS action"
    )
    unchanged_df = decisions.filter("dq_run_id IS NOT NULL").selectExpr(
        "*", "'kept' AS action"
    )
    stored_df = lake.stored(RESTAMPED_DECISIONS).replace(
        unchanged_df.unionByName(backfilled_df)
    )
    store_stamped_decisions(lake, stored_df.filter("action = 'stamped'"), "dq_run_id")
    return stored_df.selectExpr("decision_id", "dq_run_id", "action")


def staged_rows_held(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release staged decisions stamped by a green run, and count released and held rows per day.

    A day with no released rows is flagged to page the on-call engineer.
    """
    lake = Lake(spark, input_dir, output_dir)
    staged_df = lake.table("decisions")
    green_runs_df = green_runs(all_runs(lake), "gold")

    def join_green_runs(join_type: str) -> DataFrame:
        return lookup_join(
            staged_df, green_runs_df, ["dq_run_id"], join_type
        ).selectExpr(*staged_df.columns)

    released_df, held_df = run_concurrently(
        spark,
        lambda: lake.stored(RELEASED_DECISIONS).upsert(join_green_runs("left_semi")),
        lambda: lake.stored(HELD_DECISIONS).replace(join_green_runs("left_anti")),
    )
    flagged_df = released_df.selectExpr("*", "false AS held").union(
        held_df.selectExpr("*", "true")
    )
    return flagged_df.groupBy(expr(f"{day_of('requested_at')} AS day")).agg(
        *exprs(
            "count(*) AS staged",
            "count_if(NOT held) AS released",
            "count_if(held AND dq_run_id IS NULL) AS held_unstamped",
            "count_if(held AND dq_run_id IS NOT NULL) AS held_not_green",
            "bool_and(held) AS page",
        )
    )
