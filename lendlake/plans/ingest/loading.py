"""Incremental, audited and restartable loading shared by the four feeds."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake import __version__
from lendlake.functions.sql import literal, literals
from lendlake.functions.times import day_of
from lendlake.session import run_concurrently
from lendlake.sources.folders import Folder, materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import StoredTable, TableSpec

OBJECT_KEY = ("object_id", "object_key")
ARRIVAL_ORDER = ("received_at", "object_id")

# Metadata recorded in the audit ledger for each raw object.
OBJECT_METADATA_COLUMNS = (
    "object_id",
    "source",
    "object_key",
    "external_id",
    "received_at",
    """CASE source WHEN 'aecb' THEN 'application/xml' WHEN 'internal_profile' THEN 'text/csv'
                   ELSE 'application/json' END AS content_type""",
    "bigint(octet_length(body)) AS byte_count",
    "sha2(body, 256) AS sha256_hex",
)


@dataclass(frozen=True)
class Feed:
    """Defines how a feed's raw objects are parsed and merged into its conformed table.

    ``parse`` returns one row per record, with ``object_id``, ``received_at``, ``position``,
    ``error`` (null for valid records) and the table's columns. The table's merge rule deduplicates
    records by key, so repeated, out-of-order or batched loads produce the same table.
    """

    name: str
    sources: tuple[str, ...]
    parse: Callable[[Lake, DataFrame], DataFrame]
    table: TableSpec
    # SQL predicate for rows exposed to consumers, and a function returning errors for the rest.
    complete: str = "true"
    gaps: Callable[[DataFrame], DataFrame] | None = None
    # Date partition column for archived raw bodies. None disables archiving.
    raw_date_column: str | None = None

    @property
    def ledger(self) -> TableSpec:
        """Spec of the audit table that tracks loaded objects."""
        return TableSpec(f"audit/{self.name}_objects", key=OBJECT_KEY)

    @property
    def errors(self) -> TableSpec:
        """Spec of the error table for unparseable objects and quarantined records."""
        return TableSpec(
            f"audit/{self.name}_errors",
            key=("object_id", "position", "error"),
            columns="object_id bigint, position int, error string, record string, run_id string",
        )

    @property
    def raw(self) -> TableSpec:
        return TableSpec(
            f"bronze/{self.name}", OBJECT_KEY, partition_by=(self.raw_date_column,)
        )

    def objects(self, lake: Lake) -> DataFrame:
        return lake.table("bronze_objects").filter(
            f"source IN ({literals(self.sources)})"
        )

    def merged(self, records: DataFrame, *extra_keys: str) -> DataFrame:
        """Merge valid records into one row per combination of ``extra_keys`` and table key."""
        return self.table.merge.apply(
            records.filter("error IS NULL"), [*extra_keys, *self.table.key]
        )

    def loaded(self, lake: Lake) -> DataFrame:
        """Return the complete rows currently stored in the table."""
        return lake.stored(self.table).read().filter(self.complete)

    def conformed(self, lake: Lake, *columns: str) -> DataFrame:
        """Return conformed rows for all of the feed's objects, including those not yet loaded.

        A backfill or limited load stores only a subset, so objects missing from the ledger are
        parsed on the fly and merged in. If ``columns`` are given, other values are pruned and never
        parsed, read or shuffled.
        """
        conformed_df = lake.conformed_feeds.get(self.name)
        if conformed_df is None:
            merge_rule = (
                self.table.merge.keeping(columns) if columns else self.table.merge
            )
            conformed_df, _ = replace(
                self, table=replace(self.table, merge=merge_rule)
            )._caught_up(lake)
        return conformed_df.filter(self.complete).selectExpr(*columns or ["*"])

    def as_loaded(self, lake: Lake, *columns: str) -> DataFrame:
        """Return stored rows for load validation, or ``conformed`` rows before the first load."""
        if lake.stored(self.ledger).exists():
            return self.loaded(lake).selectExpr(*columns or ["*"])
        return self.conformed(lake, *columns)

    def conform_once(self, lake: Lake) -> None:
        """Parse pending objects eagerly and cache the result for repeated ``conformed`` calls."""
        merged_df, needs_parsing = self._caught_up(lake)
        lake.conformed_feeds[self.name] = (
            materialize(merged_df) if needs_parsing else merged_df
        )

    def note_whole_load(self, lake: Lake) -> None:
        """Write a full-load marker so later jobs can skip checking for unprocessed objects.

        The marker is valid until a raw object file or the ledger changes.
        """
        markers = self._whole_loads(lake)
        state = self._state(lake)
        if not markers.exists(state):
            markers.create_text(state, "")

    def _whole_loads(self, lake: Lake) -> Folder:
        return lake.folder(f"audit/{self.name}_whole_loads")

    def _state(self, lake: Lake) -> str:
        return f"{lake.stored(self.ledger).version()}-{lake.raw_state}"

    def _caught_up(self, lake: Lake) -> tuple[DataFrame, bool]:
        """Return the merged stored and pending rows, and whether evaluating them needs parsing."""
        stored_table = lake.stored(self.table)
        if not stored_table.exists():
            return self.merged(self.parse(lake, self.objects(lake))), True
        if self._whole_loads(lake).exists(self._state(lake)):
            return stored_table.read(), False
        pending_df = unprocessed(self.objects(lake), lake.stored(self.ledger))
        if pending_df is None:
            return stored_table.read(), False
        updates_df = self.merged(self.parse(lake, pending_df))
        combined_df = stored_table.read().select(*updates_df.columns).union(updates_df)
        return self.table.merge.apply(combined_df, self.table.key), True


def conform_once(lake: Lake, *feeds: Feed) -> None:
    """Parse several feeds concurrently and cache the results for the rest of the job."""
    run_concurrently(lake.spark, *(partial(feed.conform_once, lake) for feed in feeds))


def unprocessed(
    objects: DataFrame, ledger: StoredTable, max_objects: int | None = None
) -> DataFrame | None:
    """Return objects missing from the ledger (the oldest if limited), or None if there are none.

    The lookup uses only IDs. Bodies are then read only from the earliest pending timestamp onward.
    """
    if not ledger.exists() and max_objects is None:
        return objects
    pending_ids = ledger.absent(objects.select(*OBJECT_KEY, "received_at"))
    if max_objects is not None:
        pending_ids = pending_ids.orderBy(*ARRIVAL_ORDER).limit(max_objects)
    pending_ids = materialize(pending_ids)
    min_received_micros = pending_ids.agg(
        expr("unix_micros(min(received_at))")
    ).first()[0]
    if min_received_micros is None:
        return None
    recent_objects = objects.filter(
        f"received_at >= timestamp_micros({min_received_micros})"
    )
    return recent_objects.join(pending_ids, list(OBJECT_KEY), "left_semi")


def load_feed(
    lake: Lake,
    feed: Feed,
    objects: DataFrame | None = None,
    *,
    max_objects: int | None = None,
) -> DataFrame:
    """Load unprocessed objects and return the full conformed table.

    Nothing is written if there are no new objects.
    """
    is_full_load = objects is None and max_objects is None
    objects = feed.objects(lake) if objects is None else objects
    ledger = lake.stored(feed.ledger)
    pending_df = unprocessed(objects, ledger, max_objects)
    if pending_df is None:
        return feed.as_loaded(lake)
    object_metadata = pending_df.selectExpr(*OBJECT_METADATA_COLUMNS)
    store_batch(
        lake, feed, feed.parse(lake, pending_df), object_metadata, feed.raw, pending_df
    )
    if is_full_load:
        feed.note_whole_load(lake)
    return feed.loaded(lake)


def store_batch(
    lake: Lake,
    feed: Feed,
    records: DataFrame,
    object_metadata: DataFrame,
    raw_table: TableSpec,
    raw_df: DataFrame,
) -> None:
    """Write a batch's records, errors and raw content (if the feed archives it) in one run.

    ``object_metadata`` is appended to the ledger last and all earlier steps are idempotent, so an
    interrupted load can safely be rerun.
    """
    with lake.runs.record(feed.name, parser_version=__version__) as run:
        run_id_expr = f"{literal(run.run_id)} AS run_id"
        records.persist()

        def archive_raw() -> None:
            if feed.raw_date_column:
                partition_expr = f"{day_of('received_at')} AS {feed.raw_date_column}"
                lake.stored(raw_table).insert_absent(
                    raw_df.selectExpr("*", partition_expr)
                )

        def write_records_and_errors() -> None:
            table = lake.stored(feed.table)
            upserted_df = table.upsert(feed.merged(records))
            errors = records.filter("error IS NOT NULL")
            if feed.gaps:
                incomplete_df = upserted_df.filter(f"NOT ({feed.complete})")
                merged_df = table.read().join(
                    incomplete_df, list(feed.table.key), "left_semi"
                )
                errors = errors.unionByName(
                    feed.gaps(merged_df), allowMissingColumns=True
                )
            lake.stored(feed.errors).insert_absent(errors.selectExpr("*", run_id_expr))

        try:
            run_concurrently(lake.spark, archive_raw, write_records_and_errors)
            record_counts = records.filter("error IS NULL").groupBy("object_id").count()
            ledger_entries = object_metadata.selectExpr("*", run_id_expr).join(
                record_counts, "object_id", "left"
            )
            lake.stored(feed.ledger).append(
                ledger_entries.selectExpr(
                    "* EXCEPT (count)", "coalesce(count, 0) AS record_count"
                )
            )
        finally:
            records.unpersist()
