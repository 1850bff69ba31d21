"""Queries that load export files into the raw, bronze and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession

from sitewatch import schemas
from sitewatch.plans import bronze, ingest
from sitewatch.queries.layers import Layers
from sitewatch.sources import exports
from sitewatch.sources.inputs import Folder
from sitewatch.sources.landing import repartition_files
from sitewatch.sources.workbooks import XLS, XLSX, has_signature, scan_workbooks


def workbook_scan(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Parse the first sheet of each readable xlsx file into rows of strings, ignoring file name."""
    return scan_workbooks(Layers(spark, data_dir).landed_files(), XLSX)


def legacy_workbook_scan(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Parse the first sheet of each legacy binary xls file into rows of strings."""
    files = Layers(spark, data_dir).export_files.filter(has_signature(XLS))
    return scan_workbooks(repartition_files(files), XLS)


def file_load_report(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Report each file's detected format, header row, and row count or failure reason."""
    data = Layers(spark, data_dir)
    decoded = exports.decode_exports(repartition_files(data.export_files), data.specs)
    return exports.build_load_report(decoded).select(*schemas.LOAD_REPORT)


def schema_drift(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Report each file's missing headers as errors and unexpected headers as warnings."""
    data = Layers(spark, data_dir)
    decoded = exports.decode_exports(
        repartition_files(data.export_files), data.specs, [XLSX]
    )
    return exports.header_drift(decoded).select(*schemas.SCHEMA_DRIFT)


def ingest_exports(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Load pending xlsx exports into the raw table, with canonical columns and lineage."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse()
    ingest.ingest_files(warehouse, data.landed_files(), data.specs, [XLSX])
    return warehouse.raw.read()


def ingest_all_formats(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Load pending exports into the raw table, including legacy xls files."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse()
    ingest.ingest_files(warehouse, data.landed_files(), data.specs)
    return warehouse.raw.read()


def configured_ingest(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Load each source using only its configured file pattern, header row and column mapping."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse()
    ingest.ingest_by_pattern(warehouse, data.landed_files(), data.specs, [XLSX])
    return warehouse.raw.read()


def bronze_load(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Validate and cast every run's raw rows, and append the valid ones to bronze."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    bronze.append_valid(warehouse, data.raw)
    return warehouse.bronze.read()


def bronze_quarantine(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Quarantine every run's invalid rows, with the original row and all rejection reasons."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    bronze.append_rejected(warehouse, data.raw)
    return warehouse.rejected.read()


def multi_source_rejects(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Write invalid rows from all providers to a shared quarantine table."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    bronze.append_rejected(warehouse, data.raw)
    bronze.load_audit_records(warehouse, data.audit_records)
    return warehouse.rejected.read().drop("source_file", "row_ord")


def high_water_filter(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Filter each run to the rows updated since its source's high-water mark."""
    data = Layers(spark, data_dir)
    updated_rows = bronze.advance_high_water_marks(data.warehouse(bronze=data.bronze))
    return updated_rows.select(
        "source", *schemas.ROW_KEY, "doc_ref", "last_updated_date", "high_water_mark"
    )
