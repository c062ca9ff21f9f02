"""Build a prefix trie of conversation turns and measure the savings from prefix sharing.

Each turn is hashed to a 128-bit symbol up front, so no text is shuffled. Identical conversations
are aggregated before the paths are globally sorted, which spreads even the most common first turn
over many tasks. Each task contracts its own forest, and the few remaining entries are merged with
those of adjacent partitions until a single task finalizes the root.

A path holds a bounded number of turns. Longer conversations are split into several paths, each
starting with a hash of all preceding turns, and their subtree statistics are rolled up into the
preceding path.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    spark_partition_id,
)

from lendlake.functions.sql import exprs
from lendlake.llm.corpus import broadcast_if_small, text_or_empty
from lendlake.llm.trie_forest import (
    FOREST_SCHEMA,
    SYMBOL_BYTES,
    STAT_COLUMNS,
    contract_forest,
)
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import with_totals_before
from lendlake.sources.folders import materialize, drop_scratch_tables

_ENTRY_COLUMNS = (*STAT_COLUMNS, "offset", "path", "sizes", "was_open")
_TURN_EXPR = "concat(octet_length(role), ':', role, text)"


@dataclass(frozen=True)
class TrieLimits:
    """Size limits that bound memory usage. They do not affect results."""

    turns_per_path: int = 1024
    forests_per_merge: int = 256

    def __post_init__(self):
        if self.turns_per_path < 1 or self.forests_per_merge < 2:
            raise ValueError(
                f"{self} needs a turn in a path and two forests in a merge"
            )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns.

    A node's members are the conversations that start with its prefix.

    ``nodes`` has one row per node, with the root at ``depth`` 0: its id ``node``, its smallest
    member ``conv_id`` and its parent's, ``n_convs``, ``n_children``, and the subtree totals
    ``n_leaves`` and ``saved_tokens``, the sum of ``n_convs - 1`` times the size of the last turn.
    ``ends`` maps each conversation's ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame
    _paths: DataFrame
    _turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text``, both null for the root."""
        steps = self._paths.selectExpr("*", "posexplode(sizes) AS (step, size)").filter(
            "step > 0"
        )
        symbols = steps.selectExpr(
            "conv_id",
            "offset + step AS depth",
            f"substr(path, step * {SYMBOL_BYTES} + 1, {SYMBOL_BYTES}) AS symbol",
        )
        texts = self._turns.select("conv_id", "symbol", "role", "text").distinct()
        turns = symbols.join(texts, ["conv_id", "symbol"]).drop("symbol")
        return self.nodes.join(turns, ["conv_id", "depth"], "left")


def build_prefix_trie(
    turns: DataFrame,
    *,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    size: Column | None = None,
    layout: TrieLimits = TrieLimits(),
) -> PrefixTrie:
    """Build a trie from one row per turn. Turns are equal if their role and full text match.

    ``conversations`` may list additional integer ids; those without turns end at the root. ``size``
    is the cost of a turn, by default its text length in code points. A null role, text or size is
    treated as empty. Turns are ordered by ``turn_column``, nulls first, with ties broken by a hash
    of role and text. Duplicate rows count as repeated turns, rows with a null id are dropped, and
    other columns are ignored. With no conversations the trie has no nodes, not even the root.
    """
    conv_id = col(id_column).cast("bigint")
    text = text_or_empty(text_column)
    cost = coalesce((length(text) if size is None else size).cast("bigint"), lit(0))
    hashed_turns = (
        turns.select(conv_id, turn_column, text_or_empty(role_column), text, cost)
        .toDF("conv_id", "turn", "role", "text", "size")
        .filter("conv_id IS NOT NULL")
        .withColumn("symbol", expr(_digest(_TURN_EXPR)))
    )
    symbols = materialize(hashed_turns.drop("role", "text"))
    extra_convs = (
        symbols.limit(0) if conversations is None else conversations.select(conv_id)
    )
    ids = extra_convs.select(extra_convs[0]).toDF("conv_id").dropna()
    paths = materialize(_paths(symbols, ids, layout.turns_per_path))
    drop_scratch_tables(symbols)

    nodes = _build_nodes(_with_subtree_stats(paths, layout), layout)
    return PrefixTrie(
        nodes.filter("level > 1 OR offset = 0").selectExpr(
            "node",
            "conv_id",
            "offset + level - 1 AS depth",
            "parent_conv_id",
            *STAT_COLUMNS[1:],
        ),
        paths.filter("NOT goes_on AND (size(sizes) > 1 OR offset = 0)").selectExpr(
            "conv_id", f"{_digest('path')} AS node"
        ),
        paths,
        hashed_turns,
    )


def _digest(value: str) -> str:
    return f"unhex(left(sha2({value}, 256), {2 * SYMBOL_BYTES}))"


def _paths(symbols: DataFrame, ids: DataFrame, turns_per_path: int) -> DataFrame:
    """Return ``(conv_id, offset, path, sizes, goes_on)``; ``offset`` counts the preceding turns.

    Numbering turns takes several passes and shuffles, so it is only done for split conversations.
    """
    lengths = symbols.groupBy("conv_id").count()
    too_long = lengths.filter(f"count >= {turns_per_path}").select("conv_id")
    split_ids = broadcast_if_small(materialize(too_long))
    steps = symbols.selectExpr("conv_id", "struct(turn, symbol, size) AS step")
    unsplit = steps.unionByName(ids, allowMissingColumns=True).join(
        split_ids, "conv_id", "left_anti"
    )
    prefix = _digest("''")
    paths = _collect_steps(unsplit, "conv_id").selectExpr(
        "conv_id",
        "0L AS offset",
        f"concat({prefix}, symbols) AS path",
        "sizes",
        "false goes_on",
    )
    return paths.union(
        _split_paths(symbols.join(split_ids, "conv_id", "left_semi"), turns_per_path)
    )


def _collect_steps(steps: DataFrame, *by: str) -> DataFrame:
    """Collect each group's steps, in order, into ``symbols`` and ``sizes``."""
    return (
        steps.groupBy(*by)
        .agg(expr("sort_array(collect_list(step)) AS steps"))
        .selectExpr(
            *by,
            "unhex(array_join(transform(steps.symbol, s -> hex(s)), '')) AS symbols",
            "array_prepend(steps.size, 0L) AS sizes",
        )
    )


def _split_paths(symbols: DataFrame, turns_per_path: int) -> DataFrame:
    """Split conversations with at least ``turns_per_path`` turns into multiple paths.

    A full path is always followed by another, possibly empty, so that the boundary node has all
    its members in both paths.
    """
    numbered = with_totals_before(
        symbols, ["conv_id"], ["turn"], ["symbol"], place=("sum", "1")
    )
    offset = "({0} DIV {1}) * {1} AS offset"
    steps = numbered.selectExpr(
        "conv_id",
        f"""inline(slice(array(
            struct({offset.format("place", turns_per_path)}, struct(place, symbol, size) AS step),
            struct({offset.format("(place + 1)", turns_per_path)}, NULL AS step)),
            1, IF((place + 1) % {turns_per_path} = 0, 2, 1)))""",
    )
    window_spec = "PARTITION BY conv_id ORDER BY offset"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    hashes = (
        f"bit_xor(xxhash64({seed}, offset, symbols)) {over_preceding}"
        for seed in range(2)
    )
    prefix = _digest(f"concat_ws(':', {', '.join(hashes)})")
    return _collect_steps(steps, "conv_id", "offset").selectExpr(
        "conv_id",
        "offset",
        f"concat({prefix}, symbols) AS path",
        "sizes",
        f"lead(size(sizes), 1, 0) OVER ({window_spec}) > 1 AS goes_on",
    )


def _with_subtree_stats(paths: DataFrame, layout: TrieLimits) -> DataFrame:
    """Add statistics for the subtree below each path's last node.

    Each continuation trie is attributed to its smallest member.
    """
    base = paths.selectExpr(
        "*", "bigint(goes_on) n_children", "0L n_leaves", "0L saved_tokens"
    )
    continuations = base.filter("offset > 0")
    if continuations.isEmpty():
        return base
    roots = _build_nodes(continuations, layout).filter("level = 1 AND n_children > 0")
    stats = roots.selectExpr(
        "conv_id", f"offset - {layout.turns_per_path} AS offset", *STAT_COLUMNS[2:]
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("offset"))
    totals = {
        name: F.sum(name).over(reverse_window) for name in ("n_leaves", "saved_tokens")
    }
    return (
        paths.join(stats, ["conv_id", "offset"], "left").fillna(0).withColumns(totals)
    )


def _build_nodes(paths: DataFrame, layout: TrieLimits) -> DataFrame:
    """Build the trie nodes for ``paths``. A node at ``level`` 1 represents a path's prefix hash."""
    entries = paths.groupBy("path", "offset").agg(
        *exprs(
            "min(conv_id) conv_id",
            "count(*) n_convs",
            "max(sizes) sizes",
            "false was_open",
        ),
        *(F.sum(name).alias(name) for name in STAT_COLUMNS[2:]),
    )
    pending, stages = entries.orderBy("path"), []
    n_forests = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        is_final = n_forests == 1
        contracted = pending.select(*_ENTRY_COLUMNS).mapInArrow(
            partial(contract_forest, is_final), FOREST_SCHEMA
        )
        stages.append(
            materialize(contracted.withColumn("forest", spark_partition_id()))
        )
        if is_final:
            break
        n_forests = -(-n_forests // layout.forests_per_merge)
        partition_id = expr(f"int(forest DIV {layout.forests_per_merge})")
        unmerged = stages[-1].filter("path IS NOT NULL")
        pending = unmerged.repartitionById(
            n_forests, partition_id
        ).sortWithinPartitions("forest", "place")

    nodes = reduce(DataFrame.union, stages).filter("node IS NOT NULL")
    is_orphan = expr("parent_conv_id IS NULL AND level > 1")
    parents = nodes.filter("was_open").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    resolved = lookup_join(
        nodes.filter(is_orphan).drop("parent_conv_id"), parents, ["parent"]
    )
    return nodes.filter(~is_orphan).unionByName(resolved)
