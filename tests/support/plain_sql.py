"""Evaluate the library's SQL statements with DuckDB."""

import duckdb

from sitewatch.queries import statements
from tests.support.tables import INPUT_SCHEMAS


class SqlReference:
    """Run SQL statements by name against a folder of input tables, caching each step's result."""

    def __init__(self, folder):
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        self.texts = statements.load_sql_files()
        for name in INPUT_SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def __getitem__(self, name):
        if name not in INPUT_SCHEMAS:
            steps = statements.resolve_dependencies(name, self.texts)
            for step in steps:
                self.database.execute(
                    f"CREATE TABLE IF NOT EXISTS {step} AS {self.texts[step]}"
                )
            name = steps[-1]
        return self.database.sql(f"FROM {name}").to_arrow_table()

    def rows(self, name):
        return self[name].to_pylist()
