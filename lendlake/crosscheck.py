"""DuckDB reference queries, stored next to the jobs, that define each job's expected output.

``<job>.sql`` references input tables and other jobs' results by name. A header line such as
``-- uses: aml_reconcile, profile_load`` declares its dependencies. Sessions must be in UTC.
"""

from collections.abc import Iterable
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by result name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = statements().get(name, "").partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_PREFIX).split(",")
        if header.startswith(_USES_PREFIX)
        else []
    )
    all_deps = (
        dep
        for parent in map(str.strip, direct_deps)
        for dep in (*resolve_dependencies(parent), parent)
    )
    return list(dict.fromkeys(all_deps))


def build_standalone_statements(names: Iterable[str]) -> dict[str, str]:
    """Inline each named statement's dependencies as CTEs, skipping it if any SQL is missing."""
    sql_by_name, standalone = statements(), {}
    for name in names:
        steps = [*resolve_dependencies(name), name]
        if all(step in sql_by_name for step in steps):
            ctes = ",\n".join(f"{step} AS (\n{sql_by_name[step]})" for step in steps)
            standalone[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return standalone
