"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitewatch import schemas
from sitewatch.sources.tables import Table

INPUT_SCHEMAS = {
    "raw_exports": schemas.RAW,
    "ingest_runs": schemas.RUNS,
    "export_files": schemas.EXPORT_FILES,
    "source_specs": schemas.SOURCE_SPECS,
    "accepted_types": schemas.ACCEPTED_TYPES,
    "site_registry": schemas.REGISTRY,
    "audit_records": schemas.AUDIT_RECORDS,
    "match_reviews": schemas.MATCH_REVIEWS,
    "delivery_receipts": schemas.RECEIPTS,
    "notification_receipts": schemas.NOTIFICATION_RECEIPTS,
    "recommendation_outcomes": schemas.OFFERS,
    "previous_registry": schemas.REGISTRY,
    "client_accounts": schemas.CLIENT_ACCOUNTS,
    "client_sites": schemas.CLIENT_SITES,
    "supply_links": schemas.SUPPLY_LINKS,
}


def arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing fields with null."""
    duckdb_types = {
        name: dtype.replace("timestamp", "timestamptz")
        .replace("array<string>", "string[]")
        .translate(str.maketrans("<>", "()"))
        for name, dtype in schema.items()
    }
    columns = ", ".join(
        f"NULL::{dtype} AS {name}" for name, dtype in duckdb_types.items()
    )
    arrow_schema = duckdb.connect().sql(f"SELECT {columns}").to_arrow_table().schema
    return pa.Table.from_pylist(list(rows), arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(folder, **tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def run(batch_id, run_date, full=False, source="regulator"):
    run_ts = datetime.fromisoformat(run_date).replace(tzinfo=UTC)
    return {
        "ingestion_batch_id": batch_id,
        "source": source,
        "run_ts": run_ts,
        "is_full_snapshot": full,
    }


def raw_rows(*overrides):
    """Build one raw row per dict of overrides, starting from valid defaults for batch 'a'."""
    defaults = {
        "ingestion_batch_id": "a",
        "source": "regulator",
        "source_file": "export.xlsx",
        "doc_ref": "1",
        "document_type": "GMPC",
        "location_id": "L1",
        "site_name": "Acme Labs",
        "country": "Norland",
        "inspection_end_date": "2024-01-01",
        "issue_date": "2024-02-01",
        "last_updated_date": "2024-02-01",
    }
    return [
        defaults | {"row_ord": i} | override for i, override in enumerate(overrides, 1)
    ]


def row_multiset(table):
    """Return a Counter of DataFrame or Arrow table rows, with floats rounded to nine decimals."""
    table = table if isinstance(table, pa.Table) else table.toArrow()

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        return float(f"{value:.9f}") if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in table.columns))
    )


def assert_rows(actual, expected):
    """Assert that rows match a list of tuples or an Arrow table (on its columns), in any order."""
    if isinstance(expected, pa.Table):
        actual = actual.select(expected.column_names)
        expected = row_multiset(expected)
    actual_counts = row_multiset(actual)
    expected_counts = Counter(expected)
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert not missing and not extra, f"missing {missing[:3]}, unexpected {extra[:3]}"


@contextmanager
def failing_write(table):
    """Make writes to `table` fail and assert that the enclosed block raises the error."""
    original_write = Table._write

    def patched_write(self, *args):
        if self.path == table.path:
            raise OSError("the disk is gone")
        original_write(self, *args)

    with mock.patch.object(Table, "_write", patched_write), pytest.raises(
        Exception, match="disk is gone"
    ):
        yield
