"""Extract records from CSV files split into blocks at line feeds, including quoted line feeds.

A block alone does not show whether it starts inside a quoted field, so it is scanned under both
start states. A pass over the small per-block summaries then determines the actual state and the
record offset. Only the fragments of records that span a block boundary are then shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.functions.delimited import split_csv_records
from lendlake.functions.sql import with_computed
from lendlake.sources.folders import materialize

_PRECEDING_BLOCKS_WINDOW = """OVER (PARTITION BY object_id ORDER BY block
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def extract_records_from_blocks(blocks: DataFrame) -> DataFrame:
    """Convert ``(object_id, block, content)`` blocks to ``(object_id, position, record)`` rows."""
    blocks_with_state = blocks.join(
        materialize(_block_start_states(blocks)), ["object_id", "block"]
    )
    fragments = with_computed(
        blocks_with_state, records=_split_records_sql("quoted")
    ).selectExpr("* EXCEPT (content)", "posexplode(records) AS (at, piece)")
    indexed = fragments.selectExpr(
        "object_id",
        "block",
        "int(earlier + at - int(quoted)) AS position",
        "IF(quoted AND at = 0, substr(piece, 2), piece) AS record",
        "quoted AND at = 0 OR goes_on AND at = size(records) - 1 AS is_part",
    )
    sorted_fragments_expr = "sort_array(collect_list(struct(block, record))).record"
    fragment_groups = indexed.filter("is_part").groupBy("object_id", "position")
    complete_records = indexed.filter("NOT is_part").select(
        "object_id", "position", "record"
    )
    return complete_records.union(
        fragment_groups.agg(expr(f"array_join({sorted_fragments_expr}, '')"))
    )


def _split_records_sql(quoted_expr: str, suffix: str = "") -> str:
    """Build SQL that splits a block into records, prepending a quote if it starts inside quotes."""
    return split_csv_records(
        f"""concat(IF({quoted_expr}, '"', ''), string(content), '{suffix}')"""
    )


def _block_start_states(blocks: DataFrame) -> DataFrame:
    """Compute each block's start (``quoted``) and end (``goes_on``) state and its record offset."""

    def build_scan_expr(starts_quoted: bool) -> str:
        # A sentinel appended to the block parses as its own record unless a quote is still open.
        is_open = "element_at(found, -1) != '.'"
        summary_fields = f"{is_open} AS open, size(found) - int(NOT {is_open}) - {int(starts_quoted)} AS begun"
        return f"transform(array({_split_records_sql(str(starts_quoted), '.')}), found -> struct({summary_fields}))[0]"

    summaries = with_computed(
        blocks, plain=build_scan_expr(False), inside=build_scan_expr(True)
    ).drop("content")
    # A block preserves the quote state, toggles it, or resets it regardless of its start state.
    with_toggles = summaries.selectExpr(
        "*",
        f"count_if(plain.open AND NOT inside.open) {_PRECEDING_BLOCKS_WINDOW} AS turns",
    )
    reset_state_expr = "IF(plain.open = inside.open, int(plain.open) + turns, NULL)"
    start_states = with_toggles.selectExpr(
        "*",
        f"(nvl(last({reset_state_expr}, true) {_PRECEDING_BLOCKS_WINDOW}, 0) + turns) % 2 = 1 AS quoted",
    )
    return start_states.selectExpr(
        "object_id",
        "block",
        "quoted",
        "IF(quoted, inside, plain).open AS goes_on",
        f"nvl(sum(IF(quoted, inside, plain).begun) {_PRECEDING_BLOCKS_WINDOW}, 0) AS earlier",
    )
