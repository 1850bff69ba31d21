"""Warehouse layers, derived lazily from a folder of input tables."""

from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from sitewatch import schemas
from sitewatch.operators import (
    alerts,
    alternatives,
    curation,
    lifecycle,
    matching,
    risk,
    suppliers,
    validation,
    versions,
)
from sitewatch.operators.runs import get_latest_run_date
from sitewatch.plans.monitoring import Audience
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel, materialize, new_shared_path
from sitewatch.sources.inputs import Inputs
from sitewatch.sources.landing import read_landing, write_landing
from sitewatch.sources.specs import SourceSpec, specs_from_table


class RecommendationInputs(NamedTuple):
    """Input DataFrames for supplier recommendations."""

    status: DataFrame
    standing: DataFrame
    profiles: DataFrame
    candidates: DataFrame


class Layers(Inputs):
    """Input tables and derived layers. Layers are lazy plans, so unused columns are pruned."""

    def warehouse(self, **attached_dfs: DataFrame) -> Warehouse:
        """Create a warehouse in the shared folder that contains only the attached DataFrames."""
        return Warehouse(
            self.spark, new_shared_path(self.spark, "warehouse"), **attached_dfs
        )

    def computed(self, *layers: DataFrame) -> list[DataFrame]:
        """Materialize independent layers in parallel, for queries that read them repeatedly."""
        return run_in_parallel(
            self.spark, *(partial(materialize, layer) for layer in layers)
        )

    def keep(self, name: str) -> None:
        """Materialize the named layer, so that layers derived from it later reuse the result."""
        setattr(self, name, materialize(getattr(self, name)))

    def validate_once(self) -> None:
        """Materialize bronze without site detail columns, for queries that read it repeatedly."""
        self.bronze = materialize(
            self.bronze.select(*schemas.DOCUMENT_FIELDS, "ingested_at")
        )

    def drop_superseded(self) -> None:
        """Deduplicate bronze to the latest row per document and site, then call ``validate_once``.

        For queries that need only the latest sites and documents. The latest row of a site or a
        document is also the latest for its (document, site) pair, so it is always retained.
        """
        self.bronze = versions.latest(self.bronze, ["doc_ref", "location_id"])
        self.validate_once()

    def matches_and(self, *layers: DataFrame) -> list[DataFrame]:
        """Materialize the site matches and the given layers in parallel, returned in that order."""
        layer_tasks = (partial(materialize, layer) for layer in layers)
        return run_in_parallel(
            self.spark, lambda: materialize(self.matches), *layer_tasks
        )

    def landed_files(self) -> DataFrame:
        """Extract the archived export files into a landing folder, and read them back."""
        folder = new_shared_path(self.spark, "landing")
        write_landing(self.export_files, folder)
        return read_landing(self.spark, folder)

    @cached_property
    def specs(self) -> list[SourceSpec]:
        return specs_from_table(self.source_specs)

    @cached_property
    def audience(self) -> Audience:
        return Audience(self.client_sites, self.client_accounts)

    @cached_property
    def today(self) -> date | None:
        return get_latest_run_date(self.runs)

    @cached_property
    def bronze(self) -> DataFrame:
        return validation.valid_rows(self.raw, self.runs)

    @cached_property
    def rejected(self) -> DataFrame:
        return validation.get_rejected_rows(self.raw, self.runs)

    @cached_property
    def sites(self) -> DataFrame:
        return versions.get_latest_sites(self.bronze)

    @cached_property
    def site_ids(self) -> DataFrame:
        return self.bronze.select("location_id").distinct()

    @cached_property
    def site_names(self) -> DataFrame:
        latest_rows = versions.latest(self.bronze, "location_id")
        return latest_rows.select("location_id", "site_name", "country")

    @cached_property
    def documents(self) -> DataFrame:
        return versions.get_latest_documents(self.bronze).drop(*schemas.ORIGIN)

    @cached_property
    def matches(self) -> DataFrame:
        return matching.match_sites(self.site_names, self.registry)

    @cached_property
    def verdicts(self) -> DataFrame:
        return curation.verdicts(self.reviews, self.registry)

    @cached_property
    def alerts(self) -> DataFrame:
        return alerts.build_new_alerts(self.bronze)

    @cached_property
    def episodes(self) -> DataFrame:
        return lifecycle.find_episodes(self.raw, self.runs)

    @cached_property
    def events(self) -> DataFrame:
        return lifecycle.episodes_to_events(self.episodes)

    @cached_property
    def status(self) -> DataFrame:
        return lifecycle.site_status(self.site_ids, self.episodes)

    @cached_property
    def risk_features(self) -> DataFrame:
        layers = self.computed(risk.summarize_sites_per_run(self.bronze), self.episodes)
        return risk.risk_features(*layers, self.today)

    @cached_property
    def market(self) -> RecommendationInputs:
        profiles, *_ = run_in_parallel(
            self.spark,
            lambda: materialize(alternatives.site_profiles(self.registry)),
            lambda: self.keep("episodes"),
            self.validate_once,
        )
        certified = alternatives.certified_sites(self.bronze, self.runs)
        status, certified = self.computed(self.status, certified)
        candidates = alternatives.candidate_sites(
            status, certified, profiles, self.today
        )
        return RecommendationInputs(status, self.standing(status), profiles, candidates)

    def standing(self, status: DataFrame) -> DataFrame:
        """Derive each client's supplier eligibility from site status, as of the latest run date."""
        return suppliers.get_supplier_eligibility(
            status, self.client_sites, self.client_accounts, self.today
        )
