"""Load a feed from a drop folder containing any number of raw files of any size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendlake.plans.ingest.loading import (
    OBJECT_METADATA_COLUMNS,
    OBJECT_KEY,
    Feed,
    load_feed,
    store_batch,
    unprocessed,
)
from lendlake.sources.file_blocks import compute_file_hashes, read_blocks
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.landed_files import DropFolder
from lendlake.sources.store import TableSpec
from lendlake.streaming.runner import checkpoint_of, consume

# Files above this size are never loaded as a single value.
MAX_BODY_BYTES = 16 << 20

FILES_PER_BATCH = 100_000
LARGE_FILES_PER_LOAD = 1000


@dataclass(frozen=True)
class BlockParser:
    """Block-wise parser for a feed's large files, which may be split after ``separator``.

    ``parse`` takes the objects and their blocks and returns the same records as whole-file parsing.
    """

    separator: str
    parse: Callable[[DataFrame, DataFrame], DataFrame]


def raw_blocks_table(feed: Feed) -> TableSpec:
    """Return the table spec for the large-file blocks of a feed that retains raw bodies."""
    return TableSpec(f"{feed.raw.name}_blocks", OBJECT_KEY, feed.raw.partition_by)


def load_folder(
    lake: Lake,
    feed: Feed,
    folder: DropFolder,
    incremental: bool,
    block_parser: BlockParser | None = None,
) -> DataFrame:
    """Load unprocessed files and return the full conformed table.

    Every file is checked against the ledger, so overwritten files are also detected. For immutable
    files, set ``incremental`` to discover new paths using a streaming checkpoint.
    """

    def load_objects(objects: DataFrame) -> None:
        load_feed(
            lake,
            feed,
            objects.filter(f"length <= {folder.max_body_bytes}").drop("length"),
        )
        if block_parser:
            _load_large_files(
                lake,
                feed,
                objects.filter(f"length > {folder.max_body_bytes}"),
                block_parser,
            )

    def load_batch(objects: DataFrame, batch: str) -> None:
        stream_name, _, batch_id = batch.rpartition("/")
        load_objects(
            objects.unionByName(
                folder.skipped(checkpoint_of(lake, stream_name), int(batch_id), objects)
            )
        )

    if incremental:
        consume(lake, f"{feed.name}_files", folder.stream(FILES_PER_BATCH), load_batch)
    if not (incremental and lake.stored(feed.table).exists()):
        load_objects(folder.scan())
    return feed.loaded(lake)


def _load_large_files(
    lake: Lake, feed: Feed, objects: DataFrame, parser: BlockParser
) -> None:
    ledger = lake.stored(feed.ledger)
    while (pending := unprocessed(objects, ledger, LARGE_FILES_PER_LOAD)) is not None:
        files = materialize(pending)
        blocks = read_blocks(files, parser.separator)
        hashes = compute_file_hashes(blocks)
        metadata = (
            files.selectExpr(*OBJECT_METADATA_COLUMNS)
            .drop(*hashes.columns[1:])
            .join(hashes, "object_id")
        )
        raw_blocks = blocks.join(files.drop("body"), "object_id")
        store_batch(
            lake,
            feed,
            parser.parse(files, blocks),
            metadata,
            raw_blocks_table(feed),
            raw_blocks,
        )
