"""Expected results for each job, computed by its DuckDB SQL or Python reference implementation."""

from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lendlake.crosscheck import resolve_dependencies, statements
from lendlake.sources.schemas import INPUT_SCHEMAS
from tests.support.brute_force import VERSIONS


class ExpectedResults:
    def __init__(self, folder, **overrides):
        self.folder = folder
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'; SET threads = 1")
        for table in INPUT_SCHEMAS:
            has_override = table in overrides
            rows = (
                overrides[table]
                if has_override
                else pq.read_table(Path(folder) / f"{table}.parquet")
            )
            self.db.from_arrow(rows).create(table)
        self.rows = cache(self._rows)

    def query(self, sql):
        return self.db.sql(sql).to_arrow_table().to_pylist()

    def with_objects(self, condition):
        """Return a new instance with ``bronze_objects`` filtered by a SQL condition."""
        objects = self.db.sql(f"FROM bronze_objects WHERE {condition}").to_arrow_table()
        return ExpectedResults(self.folder, bronze_objects=objects)

    def _rows(self, name):
        """Return the rows of an input table or job, materializing job results as table ``name``."""
        if name in VERSIONS:
            rows = list(VERSIONS[name](self))
            if rows:
                self.db.from_arrow(pa.Table.from_pylist(rows)).create(name)
            return rows
        if name not in INPUT_SCHEMAS:
            for dependency in resolve_dependencies(name):
                self.rows(dependency)
            self.db.execute(f"CREATE TABLE {name} AS {statements()[name]}")
        return self.query(f"FROM {name}")
