"""Read the input tables from a folder using their declared schemas."""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sitewatch import schemas
from sitewatch.sources import filesystem


class Overlay(NamedTuple):
    """An input folder plus DataFrames that override its tables by name."""

    folder: str
    tables: Mapping[str, DataFrame]


Folder = str | Overlay


def _table(name: str, schema: schemas.Schema) -> cached_property:
    def read(inputs: "Inputs") -> DataFrame:
        if name in inputs.overlaid:
            return inputs.overlaid[name]
        return inputs.spark.read.schema(schemas.to_ddl(schema)).parquet(
            inputs.path(name)
        )

    return cached_property(read)


class Inputs:
    """Lazily loaded input tables, each stored as a ``NAME.parquet`` file or folder."""

    raw = _table("raw_exports", schemas.RAW)
    runs = _table("ingest_runs", schemas.RUNS)
    export_files = _table("export_files", schemas.EXPORT_FILES)
    source_specs = _table("source_specs", schemas.SOURCE_SPECS)
    accepted_types = _table("accepted_types", schemas.ACCEPTED_TYPES)
    registry = _table("site_registry", schemas.REGISTRY)
    previous_registry = _table("previous_registry", schemas.REGISTRY)
    audit_records = _table("audit_records", schemas.AUDIT_RECORDS)
    reviews = _table("match_reviews", schemas.MATCH_REVIEWS)
    receipts = _table("delivery_receipts", schemas.RECEIPTS)
    notification_receipts = _table(
        "notification_receipts", schemas.NOTIFICATION_RECEIPTS
    )
    offers = _table("recommendation_outcomes", schemas.OFFERS)
    client_accounts = _table("client_accounts", schemas.CLIENT_ACCOUNTS)
    client_sites = _table("client_sites", schemas.CLIENT_SITES)
    supply_links = _table("supply_links", schemas.SUPPLY_LINKS)

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        path, self.overlaid = folder if isinstance(folder, Overlay) else (folder, {})
        self.folder = str(path).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the overlay or the folder."""
        return name in self.overlaid or filesystem.exists(self.spark, self.path(name))


def read_accepted_types(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained CSV of accepted document types, failing on malformed rows."""
    df = spark.read.csv(
        path,
        schema=schemas.to_ddl(schemas.ACCEPTED_TYPES),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        dateFormat="yyyy-MM-dd",
        mode="FAILFAST",
    )
    return df.replace("", None)
