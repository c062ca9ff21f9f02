"""Run user-defined SQL from rules and detectors against named tables."""

import re
from datetime import datetime

from pyspark.sql import DataFrame

from lendlake.functions.sql import literal
from lendlake.functions.times import calendar_day
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import INPUT_SCHEMAS

CONFORMED_TABLES = {
    "bureau_reports": BUREAU,
    "fraud_scores": FRAUD,
    "screenings": SCREENINGS,
    "profiles": PROFILES,
}

# Logical plan nodes that can cause side effects or read data outside the provided tables.
_FORBIDDEN_NODE = re.compile(
    r'"class":"[\w.]*(CallMethodViaReflection|TryReflect|ScriptTransformation'
    r'|(?<!Local)(?<!OneRow)Relation|RDD|\.View)"'
)

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_TOKEN = re.compile(
    rf"""'(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | {_COMMENT}
      | (?P<ending> ;(?>\s|;|{_COMMENT})*\Z )
      | (?<![\w.]) (?P<today> current_date\b(?:\s*\(\s*\))? | curdate\s*\(\s*\) )
      | (?<![\w.:]) (?P<now> current_timestamp\b(?:\s*\(\s*\))? | now\s*\(\s*\) | :as_of\b )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)


def run_declared_query(lake: Lake, sql: str, as_of: datetime) -> DataFrame:
    """Run a read-only query restricted to the input and conformed tables.

    ``:as_of``, ``now()`` and ``current_timestamp`` resolve to ``as_of``, and ``current_date`` to
    its UTC date. The SQL is wrapped in a subquery, so non-query statements fail to parse. Table
    names are scoped to this query and do not affect the session's views.
    """
    if "${" in sql:
        raise ValueError("declared SQL may not read settings, which include secrets")
    substitutions = {
        "ending": "",
        "today": literal(calendar_day(as_of)),
        "now": literal(as_of),
    }
    sql = _TOKEN.sub(lambda token: substitutions.get(token.lastgroup, token[0]), sql)
    query = f"SELECT * FROM ((\n{sql}\n) LIMIT ALL) AS declared"

    words = set(re.findall(r"\w+", sql.lower()))
    tables = {name: lake.table(name) for name in words & INPUT_SCHEMAS.keys()}
    tables |= {
        name: feed.conformed(lake)
        for name, feed in CONFORMED_TABLES.items()
        if name in words
    }

    # Replace the allowed tables with empty stubs, so any source left in the plan is forbidden.
    table_stubs = {
        name: f"inline(CAST(NULL AS array<{df.schema.simpleString()}>))"
        for name, df in tables.items()
    }
    dry_run_df = lake.spark.sql(_prepend_source_ctes(table_stubs, query))
    if _FORBIDDEN_NODE.search(dry_run_df._jdf.queryExecution().analyzed().toJSON()):
        raise ValueError(
            "declared SQL may read only the known tables, and call no Java or scripts"
        )
    if not tables:
        return dry_run_df
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return lake.spark.sql(
        _prepend_source_ctes({name: f"{{{name}}}" for name in tables}, escaped_query),
        **tables,
    )


def _prepend_source_ctes(sources: dict[str, str], query: str) -> str:
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {source})" for name, source in sources.items()
    )
    return f"WITH {ctes} {query}" if sources else query
