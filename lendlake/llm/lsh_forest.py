"""A MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005), stored as sorted tables.

Each tree labels a set with a sequence of min-hashes. Sorting the leaves by label flattens the
prefix trie: every inner node is a contiguous range of rows. Two sets of Jaccard similarity s
share a prefix of length d in a given tree with probability s ** d, so shortening the prefixes that
must match raises recall.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from lendlake.functions.sql import exprs, literal
from lendlake.llm.arrays import Ragged, mix64
from lendlake.llm.batches import to_struct_array
from lendlake.operators.joins import lookup_join
from lendlake.sources.folders import materialize

LABELS_SCHEMA = "array<struct<root: bigint, path: bigint>>"

_DIGIT_BITS = 8


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries whose labels have ``longest`` min-hashes.

    The first ``shortest`` min-hashes must always match. A label is stored as ``root``, a single
    hash of the tree and that prefix, and ``path``, one byte for each remaining min-hash.
    """

    trees: int = 24
    shortest: int = 4
    longest: int = 8

    def __post_init__(self):
        if not (
            self.trees > 0 and 0 < self.shortest <= self.longest < self.shortest + 8
        ):
            raise ValueError(
                f"{self} needs trees, and labels of at most 7 optional min-hashes"
            )

    def miss_chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two sets share no prefix of length ``depth`` in any tree."""
        return (1 - similarity**depth) ** self.trees

    def labels(self, sets: Ragged) -> pa.Array:
        """Compute one label per tree for each set of well-mixed hashes.

        The result follows ``LABELS_SCHEMA``. Empty sets get no labels.
        """
        non_empty = sets.lengths > 0
        values = sets.values.astype(np.uint32)
        starts = sets.bounds[:-1][non_empty]
        seeds = mix64(np.arange(1, self.trees * self.longest + 1)).reshape(
            self.longest, -1
        )
        roots = np.tile(seeds[0], (len(starts), 1))
        paths = np.zeros_like(roots)
        for depth, factors in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes = [
                np.minimum.reduceat(values * factor, starts) for factor in factors
            ]
            digits = mix64(roots + np.transpose(min_hashes))
            if depth < self.shortest:
                roots = digits
            else:
                paths = paths << _DIGIT_BITS | digits & (1 << _DIGIT_BITS) - 1
        leaves = to_struct_array(root=roots.ravel(), path=paths.ravel())
        return Ragged.of_lengths(leaves, non_empty * self.trees).to_arrow()

    def meetings(
        self,
        sets: DataFrame,
        similarity: float,
        recall: float,
        refine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Group colliding sets ``(node, labels)`` into LSH buckets ``(branch, node, leader)``.

        Each set starts from its full labels and shortens them until all its neighbours at
        ``similarity`` are found with probability ``recall``. A set that shares a full label with
        more sets has more neighbours to miss, so it uses shorter prefixes, down to a minimum of
        ``shortest``. Any single pair is found with probability at least ``recall``.

        A branch's leader ``(centrality, node)`` is its member with the most full-label collisions.
        Before leaders are chosen, ``refine`` may reassign rows with a ``branch`` and a ``node`` to
        narrower branches.
        """
        if self.miss_chance(similarity, self.shortest) > 1 - recall:
            raise ValueError(
                f"{self} cannot reach recall {recall} at similarity {similarity}"
            )
        leaves = materialize(self._matched_leaves(sets))
        exact = leaves.filter(f"matched = {self.longest}")
        exact = exact.selectExpr("node", self._branch("matched"))
        stats = lookup_join(exact, exact.groupBy("branch").count(), ["branch"]).groupBy(
            "node"
        )
        stats = stats.agg(
            *exprs("max(count) - 1 AS partners", "sum(count - 1) AS centrality")
        )

        depth_cases = (
            f"WHEN greatest(partners, 1) * {literal(self.miss_chance(similarity, depth))} "
            f"<= {literal(1.0 - recall)} THEN {depth}"
            for depth in range(self.longest, self.shortest - 1, -1)
        )
        with_min_depth = leaves.join(stats, "node", "left").selectExpr(
            "*", f"CASE {' '.join(depth_cases)} ELSE {self.shortest} END AS top"
        )
        # Minimum depths differ between sets, so also emit each set at its longer prefixes.
        depths = range(self.shortest, self.longest + 1)
        max_depth = max(
            d for d in depths if self.miss_chance(similarity, d) <= 1 - recall
        )
        members = materialize(
            with_min_depth.filter("matched >= top")
            .selectExpr(
                "*", f"explode(sequence(top, least(matched, {max_depth}))) AS depth"
            )
            .selectExpr(
                self._branch("depth"), "node", "coalesce(centrality, 0) AS centrality"
            )
        )
        members = refine(members) if refine else members
        branches = members.groupBy("branch").agg(
            *exprs("count(*) AS size", "max(struct(centrality, node)) AS leader")
        )
        candidates = lookup_join(
            members, branches.filter("size > 1"), ["branch"], "inner"
        )
        return candidates.select("branch", "node", "leader")

    def _branch(self, depth: str) -> str:
        prefix = f"shiftright(path, {_DIGIT_BITS} * ({self.longest} - {depth}))"
        return f"xxhash64(root, {depth}, {prefix}) AS branch"

    def _matched_leaves(self, sets: DataFrame) -> DataFrame:
        """Return the leaves that share a root, each with its longest common prefix length.

        The sort key includes the node so that large branches are split across tasks.
        """
        sort_keys = ["root", "path", "node"]
        leaves = sets.select("node", inline("labels"))
        tries = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        return tries.mapInArrow(
            self._match, "node bigint, root bigint, path bigint, matched int"
        )

    def _match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = _DIGIT_BITS * np.arange(self.longest - self.shortest)
        for batch in filter(len, batches):
            roots = batch["root"].to_numpy()
            paths = batch["path"].to_numpy()
            equal_digits = ((paths[1:] ^ paths[:-1])[:, None] >> shifts == 0).sum(
                axis=1
            )
            prefix_lengths = np.where(
                roots[1:] == roots[:-1], self.shortest + equal_digits, 0
            )
            # Assume a full match at batch boundaries, where the adjacent leaf is not available.
            prefix_lengths = np.pad(prefix_lengths, 1, constant_values=self.longest)
            matched = np.maximum(prefix_lengths[1:], prefix_lengths[:-1]).astype(
                np.int32
            )
            yield batch.append_column("matched", pa.array(matched)).filter(matched > 0)
