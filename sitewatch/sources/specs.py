"""Per-source ingestion settings. Adding a source requires a new spec but no code changes."""

from collections.abc import Sequence
from dataclasses import dataclass

import yaml
from pyspark.sql import DataFrame, SparkSession

from sitewatch.schemas import EXPORT_FIELDS

# Cell values that spreadsheet readers commonly treat as null.
DEFAULT_MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class SourceSpec:
    """File name pattern and sheet layout for one source.

    ``headers`` maps each export field to its sheet header; unmapped fields are null in every row.
    ``header_row`` is 1-based. ``missing_tokens`` are the cell values to treat as null.
    """

    source: str
    file_pattern: str
    header_row: int
    headers: dict[str, str | None]
    missing_tokens: Sequence[str] = DEFAULT_MISSING_TOKENS

    def __post_init__(self):
        unknown_fields = sorted(set(self.headers) - set(EXPORT_FIELDS))
        if unknown_fields:
            raise ValueError(
                f"The spec of {self.source} maps unknown fields: {unknown_fields}"
            )


def specs_from_table(specs_df: DataFrame) -> list[SourceSpec]:
    """Load specs from a config table with one row per source."""
    return [SourceSpec(**row.asDict(recursive=True)) for row in specs_df.collect()]


def specs_from_yaml(spark: SparkSession, path: str) -> list[SourceSpec]:
    """Load specs from a YAML file, or from a folder with one YAML file per source."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.{yml,yaml}")
    return [SourceSpec(**yaml.safe_load(row.value)) for row in files_df.collect()]
