"""Reference implementations of the queries in plain DuckDB SQL.

Each file in ``sql`` is one SELECT that implements the rules directly and is not tuned for scale. It
may reference input tables and other files by name. ``sql/steps`` holds intermediate steps only.
"""

import re
from importlib.resources import files

# Queries that produce the same result as another query and reuse its reference SQL.
_EQUIVALENT_QUERIES = {
    "stream_latest_documents": "silver_documents",
    "stream_ncr_alerts": "gold_ncr_alerts",
    "stream_ncr_events": "ncr_event_log",
    "stream_geo_risk": "geo_risk",
}


def load_sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    return _read_sql_folder("sql") | _read_sql_folder("sql/steps")


def _read_sql_folder(folder: str) -> dict[str, str]:
    sql_files = (
        file for file in (files(__package__) / folder).iterdir() if file.is_file()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """List the SQL files a query depends on in topological order, ending with its own file."""
    name = _EQUIVALENT_QUERIES.get(name, name)
    dependencies = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
        if table in sql_by_name
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    step
                    for table in dependencies
                    for step in resolve_dependencies(table, sql_by_name)
                ),
                name,
            ]
        )
    )


def build_query_statements() -> dict[str, str]:
    """Build a self-contained statement over the input tables for each query with reference SQL."""
    sql_by_name, statements = load_sql_files(), {}
    for name in sorted([*_read_sql_folder("sql"), *_EQUIVALENT_QUERIES]):
        steps = resolve_dependencies(name, sql_by_name)
        ctes = ",\n".join(
            f"{step} AS MATERIALIZED (\n{sql_by_name[step]})" for step in steps
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM {steps[-1]}"
    return statements
