"""Incrementally maintain tables derived row by row from an append-only source table.

Each write's batch id contains the source version it covers. Checking that a derived table is up to
date therefore needs no scan, and a run's cost is proportional to the rows it adds.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from lendlake.session import run_concurrently
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

Derivation = Callable[[DataFrame], DataFrame]


def backfill_derived_tables(
    lake: Lake, spec: TableSpec, derivations: Mapping[TableSpec, Derivation]
) -> None:
    """Backfill from the full source any derived tables left stale by an interrupted run."""
    source = lake.stored(spec)
    if version := source.version():
        for target_spec, derive in derivations.items():
            if (table := lake.stored(target_spec)).batch(
                f"{spec.name}/{version}"
            ) is None:
                table.append(
                    table.absent(derive(source.read())), f"{spec.name}/{version}"
                )


def append_and_derive(
    lake: Lake,
    spec: TableSpec,
    df: DataFrame,
    derivations: Mapping[TableSpec, Derivation],
) -> DataFrame:
    """Append ``df`` to the source table, update its derived tables and return the full source."""
    backfill_derived_tables(lake, spec, derivations)
    source = lake.stored(spec)
    appended_df = source.append(df)
    batch_id = f"{spec.name}/{source.version()}"
    writes = (
        partial(lake.stored(target_spec).append, derive(appended_df), batch_id)
        for target_spec, derive in derivations.items()
    )
    run_concurrently(lake.spark, *writes)
    return source.read()
