"""Build a trie from a sorted run of paths using union-find over adjacent common prefixes.

Adjacent entries are merged in descending order of longest common prefix (LCP) length, so each union
happens at the node where the two sides branch, after everything below that node is complete. The
exception is nodes on the paths to the run's first and last entries, which other runs may share.
These nodes stay open, and everything attached to one is contracted into a bundle (a partial
aggregate). Bundles are ordinary entries, so the same sweep also merges the runs of multiple tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

# Size of one path symbol. A node ID is the SHA-256 of its path, truncated to the same size.
SYMBOL_BYTES = 16

STAT_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

# Each row is either a finalized node or a bundle. Bundles have a path and a position in the run.
_FOREST_ARROW_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (*STAT_COLUMNS, "offset", "level", "parent_conv_id", "place")
    }
    | {name: pa.binary() for name in ("node", "parent", "path")}
    | {"sizes": pa.list_(pa.int64()), "was_open": pa.bool_()}
)
FOREST_SCHEMA = from_arrow_schema(_FOREST_ARROW_SCHEMA)
_ROWS_PER_BATCH = 10_000
_get_top_node_fields = attrgetter(*STAT_COLUMNS, "offset", "was_open")


@dataclass(slots=True)
class _Node:
    """A node at depth ``level`` whose subtree is complete, with its own ID and its parent's."""

    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    offset: int
    was_open: bool
    level: int
    node: bytes
    parent: bytes
    parent_conv_id: int | None


@dataclass(slots=True)
class _Component:
    """A group of adjacent entries, rooted at their common ancestor at depth ``level``.

    The statistics cover the conversations that end at that node or in its complete subtrees.
    ``waiting`` holds the roots of those subtrees, whose ``parent_conv_id`` is not yet set.
    """

    path: bytes
    sizes: list[int]
    offset: int
    level: int
    is_open: bool
    was_open: bool = False
    place: int | None = None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    waiting: list[_Node] = field(default_factory=list)

    def absorb(self, other: "_Component") -> None:
        """Merge another component with the same root node into this one."""
        if other.n_convs and (not self.n_convs or other.conv_id < self.conv_id):
            self.conv_id, self.place = other.conv_id, other.place
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.is_open |= other.is_open
        self.was_open |= other.was_open
        self.waiting += other.waiting

    def tallies(self) -> dict:
        return {name: getattr(self, name) for name in (*STAT_COLUMNS, "offset")}


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length, in symbols, of the longest common prefix of two paths."""
    size = min(len(first), len(second))
    differing_bits = (
        int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    ).bit_length()
    return (8 * size - differing_bits) // (8 * SYMBOL_BYTES)


class TrieSweep:
    """Build finalized ``nodes`` and open ``bundles`` from sorted entries.

    Set ``whole`` when the entries are the complete dataset.
    """

    def __init__(self, entries: list[dict], whole: bool):
        self.nodes: list[_Node] = []
        self._bundles: dict[int, dict] = {}
        boundaries = () if whole else (0, len(entries) - 1)
        components = [
            _Component(
                **entry,
                level=len(entry["sizes"]),
                is_open=index in boundaries,
                place=index,
            )
            for index, entry in enumerate(entries)
        ]
        parents = list(range(len(entries)))
        set_sizes = [1] * len(entries)

        def find_root(index: int) -> int:
            while parents[index] != index:
                parents[index] = index = parents[parents[index]]
            return index

        lcp = [common_prefix_length(a.path, b.path) for a, b in pairwise(components)]
        for edge in sorted(range(len(lcp)), key=lcp.__getitem__, reverse=True):
            small, large = sorted(
                (find_root(edge), find_root(edge + 1)), key=set_sizes.__getitem__
            )
            components[large] = self._raised(components[large], lcp[edge])
            components[large].absorb(self._raised(components[small], lcp[edge]))
            parents[small] = large
            set_sizes[large] += set_sizes[small]
        if entries:
            self.nodes += self._raised(components[find_root(0)], 0).waiting

    @property
    def bundles(self) -> list[dict]:
        """The bundles in entry order, which keeps those under the same node contiguous."""
        return [self._bundles[index] for index in sorted(self._bundles)]

    def _raised(self, component: _Component, level: int) -> _Component:
        """Return the component lifted to its ancestor at depth ``level``."""
        if component.level == level:
            return component
        if component.is_open:
            self._contract(component)
            return _Component(
                component.path, component.sizes, component.offset, level, is_open=True
            )
        self._finish(component, level)
        return component

    def _contract(self, component: _Component) -> None:
        self.nodes += component.waiting
        if component.n_convs:
            self._bundles[component.place] = component.tallies() | {
                "path": component.path[: component.level * SYMBOL_BYTES],
                "sizes": component.sizes[: component.level],
                "was_open": True,
            }

    def _finish(self, component: _Component, target_level: int) -> None:
        """Lift a component to ``target_level``, finalizing each node below that level."""
        digest = hashlib.sha256(component.path[: target_level * SYMBOL_BYTES])
        node_ids = [digest.digest()[:SYMBOL_BYTES]]
        for level in range(target_level, component.level):
            digest.update(
                component.path[level * SYMBOL_BYTES : (level + 1) * SYMBOL_BYTES]
            )
            node_ids.append(digest.digest()[:SYMBOL_BYTES])

        for child in component.waiting:
            child.parent_conv_id = component.conv_id
        self.nodes += component.waiting
        component.n_leaves += not component.n_children
        for level in range(component.level, target_level, -1):
            component.saved_tokens += (component.n_convs - 1) * component.sizes[
                level - 1
            ]
            node = _Node(
                *_get_top_node_fields(component),
                level,
                node_ids.pop(),
                node_ids[-1],
                component.conv_id,
            )
            self.nodes.append(node)
            component.n_children, component.was_open = 1, False
        subtree_root = self.nodes.pop()
        subtree_root.parent_conv_id = None
        component.level, component.waiting = target_level, [subtree_root]


def _entries(batch: pa.RecordBatch) -> list[dict]:
    """Convert a null-free batch to row dicts, column by column to avoid per-value Arrow scalars."""
    names = batch.schema.names
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False).tolist() for name in names
    }
    columns["sizes"] = [sizes.tolist() for sizes in columns["sizes"]]
    return [
        dict(zip(names, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]


def _iter_node_batches(nodes: list[_Node]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(nodes, _ROWS_PER_BATCH):
        null_columns = {
            column.name: pa.nulls(len(chunk), column.type)
            for column in _FOREST_ARROW_SCHEMA
        }
        node_columns = {
            name: list(map(attrgetter(name), chunk)) for name in _Node.__slots__
        }
        yield pa.RecordBatch.from_pydict(
            null_columns | node_columns, _FOREST_ARROW_SCHEMA
        )


def contract_forest(
    whole: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sweep a partition batch by batch, yielding nodes and, unless ``whole``, remaining bundles."""
    bundles = []
    for batch in batches:
        sweep = TrieSweep(bundles + _entries(batch), whole=False)
        bundles = sweep.bundles
        yield from _iter_node_batches(sweep.nodes)
    if whole:
        yield from _iter_node_batches(TrieSweep(bundles, whole=True).nodes)
    else:
        indexed_bundles = (
            bundle | {"place": index} for index, bundle in enumerate(bundles)
        )
        for chunk in batched(indexed_bundles, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, _FOREST_ARROW_SCHEMA)
