"""Skew-resistant running aggregates and as-of joins for groups too large for one task.

A window partitioned by key sends all rows of a hot key to one task. Instead, rows are range
partitioned by key and sort order into blocks of similar size, and windows run within each block.
Only keys that span a block boundary need totals carried between blocks. There are at most two per
block, so their totals are broadcast and the rows are shuffled once, as for a plain window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lendlake.functions.documents import to_json_text
from lendlake.functions.sql import exprs, literal, literals, struct_of, with_computed

BLOCKS_PER_SHUFFLE_PARTITION = 8
MAX_BLOCKS = 1 << 15

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


def with_blocks(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_block``, which increases with ``order_by`` within a key, and ``_is_cut`` for split keys.

    Block boundaries are a fixed-size sample of the rows, so a key gets blocks in proportion to its
    row count, even if its rows share one timestamp. Sampling reads only the key and sort columns.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(num_partitions * BLOCKS_PER_SHUFFLE_PARTITION, MAX_BLOCKS)
    key_hash = f"xxhash64({', '.join(['0', *key])}) AS key_hash"
    keyed_df = df.selectExpr("*", f"{struct_of([key_hash, *order_by])} AS _place")
    sample_df = keyed_df.groupBy(expr(f"pmod(xxhash64(_place), {num_blocks})")).agg(
        expr(f"{to_json_text('min_by(_place, xxhash64(_place))')} AS cut")
    )
    sample_json = literal(f"[{','.join(row.cut for row in sample_df.collect())}]")
    sample_type = literal(f"array<{keyed_df.schema['_place'].dataType.simpleString()}>")
    boundaries = f"sort_array(from_json({sample_json}, {sample_type}))"

    binary_search_steps = literals(
        1 << bit for bit in reversed(range(num_blocks.bit_length()))
    )
    block_index = f"""aggregate(array({binary_search_steps}), 0, (passed, step) ->
                          IF(get({boundaries}, passed + step - 1) <= _place, passed + step, passed))"""
    boundary_hashes = (
        f"get({boundaries}.key_hash, _block - 1), get({boundaries}.key_hash, _block)"
    )
    return with_computed(keyed_df, _block=block_index).selectExpr(
        "* EXCEPT (_place)",
        f"(_place.key_hash IN ({boundary_hashes})) IS TRUE AS _is_cut",
    )


def with_totals_before(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    Each aggregate is a function (``sum``, ``min`` or ``max``) and an expression. With no preceding
    rows, a sum is 0 and a min or max is null. ``df`` is read three times, so materialize it first
    if it is expensive. ``tie_breakers`` sort the few rows that are equal in ``order_by``; they are
    not sampled, so they may be wide columns.
    """
    blocks_df = with_blocks(df, key, order_by).selectExpr(
        "*", f"{struct_of(['0', *key])} AS _key"
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    row_window = f"(PARTITION BY _key, _block ORDER BY {', '.join([*order_by, *tie_breakers])} {frame})"
    block_window = f"(PARTITION BY _key ORDER BY _block {frame})"
    block_aggs = []
    running_aggs = []
    offset_aggs = []
    combined_aggs = []
    for name, (agg_func, value_expr) in aggregates.items():
        block_aggs.append(f"{agg_func}({value_expr}) AS {name}")
        running_aggs.append(f"{agg_func}({value_expr}) OVER {row_window} AS _in_{name}")
        offset_aggs.append(f"{agg_func}({name}) OVER {block_window} AS _to_{name}")
        combined_aggs.append(
            f"{_COMBINE_TEMPLATES[agg_func].format(f'_to_{name}', f'_in_{name}')} AS {name}"
        )

    offsets_df = (
        blocks_df.filter("_is_cut")
        .groupBy("_key", "_block")
        .agg(*exprs(*block_aggs))
        .selectExpr("_key", "_block", *offset_aggs)
    )
    return (
        blocks_df.selectExpr("*", *running_aggs)
        .join(broadcast(offsets_df), ["_key", "_block"], "left")
        .selectExpr(*df.columns, *combined_aggs)
    )


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    *,
    row_id: str,
    row_time: str,
    mark_time: str,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add to each left row the columns of the nearest right row with the same join key, or nulls.

    The match is the last right row whose ``mark_time`` is at or before the left ``row_time`` or, if
    ``forward``, the first at or after it. ``strict`` excludes equal timestamps. Ties between right
    rows are broken by their remaining columns in order. Null keys and timestamps never match;
    ``on`` may be empty. Both sides are unioned into one timeline, which avoids a range join.
    """
    right_struct = struct_of(
        [
            mark_time,
            *(name for name in right_df.columns if name not in (*on, mark_time)),
        ]
    )

    def to_timeline(
        df: DataFrame,
        time_col: str,
        sorts_last: bool,
        salt_expr: str,
        payload_expr: str,
    ):
        return df.selectExpr(
            *on,
            f"{'-' if forward else ''}unix_micros({time_col}) AS _time",
            f"{literal(sorts_last)} AS _goes_last",
            f"xxhash64({salt_expr}) AS _spread",
            payload_expr,
        )

    left_events_df = to_timeline(
        left_df, row_time, not strict, row_id, f"{struct_of(left_df.columns)} AS _row"
    )
    valid_right_df = right_df.dropna(subset=[*on, mark_time])
    right_events_df = to_timeline(
        valid_right_df, mark_time, strict, right_struct, f"{right_struct} AS _mark"
    )
    timeline_df = with_totals_before(
        left_events_df.unionByName(right_events_df, allowMissingColumns=True),
        on,
        ["_time", "_goes_last", "_spread"],
        _nearest=("min" if forward else "max", "_mark"),
    )
    return timeline_df.filter("_row IS NOT NULL").selectExpr("_row.*", "_nearest.*")
