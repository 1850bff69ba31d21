"""The command line: one subcommand per job that a scheduler would start."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitewatch.operators.matching import DEFAULT_MATCH_RULES, MatchRules
from sitewatch.operators.quality import batch_duplicates
from sitewatch.plans import (
    bronze,
    full_run,
    gold,
    ingest,
    maintenance,
    monitoring,
    silver,
)
from sitewatch.plans.warehouse import Warehouse
from sitewatch.queries import catalogue
from sitewatch.session import build_session
from sitewatch.sources.inputs import Inputs, Overlay, read_accepted_types
from sitewatch.sources.specs import SourceSpec, specs_from_table, specs_from_yaml
from sitewatch.streaming import jobs

# The input tables that a warehouse reads in place, if the inputs folder has them.
_OPTIONAL_INPUTS = {
    "registry": "site_registry",
    "reviews": "match_reviews",
    "raw": "raw_exports",
    "runs": "ingest_runs",
}

_ROW_STREAMS = {
    "validation": jobs.validate_rows,
    "documents": jobs.merge_documents,
    "alerts": jobs.raise_alerts,
    "monitor": jobs.monitor_exports,
    "events": jobs.log_events,
    "countries": jobs.watch_countries,
    "receipts": jobs.track_receipts,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    inputs = Inputs(spark or build_session(), args.inputs)
    attached = {
        name: getattr(inputs, name)
        for name, table in _OPTIONAL_INPUTS.items()
        if inputs.has(table)
    }
    rules = MatchRules(args.match_threshold, args.match_approximately)
    warehouse = Warehouse(inputs.spark, args.warehouse, rules, **attached)
    return args.command(warehouse, inputs, args) or 0


def _run(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Take an export through every layer, on top of earlier runs."""
    specs = _load_source_specs(inputs, args)
    accepted = _load_accepted_types(inputs, args)
    options = _get_run_options(args)
    print(
        full_run.run_export(
            warehouse, args.source, args.file, specs, accepted, **options
        )
    )


def _ingest(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Load an export into raw, bronze and quarantine: one source's own job."""
    specs = _load_source_specs(inputs, args)
    options = _get_run_options(args)
    batch_id = ingest.ingest_export(warehouse, args.source, args.file, specs, **options)
    bronze.load_runs(warehouse, [batch_id], args.source)
    print(batch_id)


def _gather(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Do the same for a folder of several sources' exports, told apart by their file patterns."""
    specs = _load_source_specs(inputs, args)
    batch_ids = ingest.ingest_folder(
        warehouse, args.folder, specs, args.batch_id, args.at
    )
    bronze.load_runs(warehouse, batch_ids)
    print(*batch_ids, sep="\n")


def _audit(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Load the audit firm's records into its bronze table and quarantine: that provider's job."""
    bronze.load_audit_records(warehouse, inputs.audit_records)


def _publish(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Finish any stopped runs, then rebuild silver, matches and gold, and check them."""
    warehouse.accepted_types.replace(_load_accepted_types(inputs, args))
    if args.merge:
        full_run.resume_incrementally(warehouse)
    else:
        full_run.resume(warehouse)


def _accepted(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Publish the compliance table with the accepted document types only."""
    warehouse.accepted_types.replace(_load_accepted_types(inputs, args))
    if args.all_providers:
        full_run.publish_all_providers(warehouse)
    else:
        gold.publish_accepted_compliance(warehouse)


def _match(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Match the stored sites to the registry again."""
    if args.previous_registry:
        print(
            silver.apply_registry_changes(
                warehouse, inputs.spark.read.parquet(args.previous_registry)
            )
        )
    else:
        print(silver.run_matching(warehouse))


def _history(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Rebuild the type 2 history of the sites."""
    silver.rebuild_site_history(warehouse)


def _curate(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Apply the curators' decisions, and rebuild their queue and the master site table."""
    silver.apply_reviews(warehouse)
    silver.rebuild_review_queue(warehouse)
    silver.rebuild_master_sites(warehouse)


def _notify(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Log the events of new runs, update site and country status, and queue notifications."""
    monitoring.monitor_new_runs(warehouse, _build_audience(inputs))


def _receipts(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Mark alerts and notifications sent or failed, as the message gateway reported."""
    gold.merge_receipts(warehouse, inputs.receipts)
    if inputs.has("notification_receipts"):
        monitoring.merge_notification_receipts(warehouse, inputs.notification_receipts)


def _check(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> int:
    """Run the assertions, or look for duplicates in one batch. Exits with 1 on any error."""
    if args.batch_id:
        errors = batch_duplicates(warehouse.bronze.read(), args.batch_id)
    else:
        errors = gold.check_quality(warehouse).filter(
            "severity = 'error' AND NOT passed"
        )
    errors.show(truncate=False)
    return 0 if errors.isEmpty() else 1


def _replay(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Rebuild every derived table but the alerts from raw."""
    maintenance.replay(
        warehouse, inputs.audit_records if inputs.has("audit_records") else None
    )


def _compact(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Rewrite the tables that small appends have left in many files."""
    print(*maintenance.compact(warehouse), sep="\n")


def _purge(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Write the raw and bronze rows that are worth keeping as new tables."""
    target = Warehouse(inputs.spark, args.target) if args.target else warehouse
    maintenance.purge(warehouse, target, args.months).groupBy(
        "keep_reason"
    ).count().show()


def _watch(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Run a stream over a landing folder."""
    if args.stream in ("monitor", "runs"):
        warehouse.accepted_types.replace(_load_accepted_types(inputs, args))
    if args.stream == "runs":
        schedule = inputs.spark.read.parquet(args.schedule) if args.schedule else None
        settings = (
            _load_source_specs(inputs, args),
            _build_audience(inputs),
            schedule,
            args.interval,
        )
        stream = jobs.run_workbooks(warehouse, args.landing, *settings)
    elif args.stream == "workbooks":
        specs = _load_source_specs(inputs, args)
        stream = jobs.ingest_workbooks(warehouse, args.landing, specs, args.interval)
    else:
        stream = _ROW_STREAMS[args.stream](warehouse, args.landing, args.interval)
    stream.awaitTermination()


def _query(warehouse: Warehouse, inputs: Inputs, args: Arguments) -> None:
    """Run a ready-made query over the inputs and all runs since, and show or store its result."""
    loaded = {"raw_exports": warehouse.raw.read(), "ingest_runs": warehouse.runs.read()}
    result = catalogue.all_queries()[args.name](
        inputs.spark, Overlay(inputs.folder, loaded)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_audience(inputs: Inputs) -> monitoring.Audience:
    links = inputs.supply_links if inputs.has("supply_links") else None
    return monitoring.Audience(inputs.client_sites, inputs.client_accounts, links)


def _load_source_specs(inputs: Inputs, args: Arguments) -> list[SourceSpec]:
    if args.specs:
        return specs_from_yaml(inputs.spark, args.specs)
    return specs_from_table(inputs.source_specs)


def _load_accepted_types(inputs: Inputs, args: Arguments) -> DataFrame:
    if args.accepted_types:
        return read_accepted_types(inputs.spark, args.accepted_types)
    return inputs.accepted_types


def _get_run_options(args: Arguments) -> dict:
    return {
        "batch_id": args.batch_id,
        "run_ts": args.at,
        "is_full_snapshot": args.full_snapshot,
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitewatch", description=__doc__)
    parser.add_argument("--inputs", required=True, help="folder of input tables")
    parser.add_argument(
        "--warehouse", default="warehouse", help="root folder of the stored tables"
    )
    parser.add_argument(
        "--match-threshold", type=float, default=DEFAULT_MATCH_RULES.threshold
    )
    parser.add_argument(
        "--match-approximately", action="store_true", help="for huge registries"
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=inspect.getdoc(run))
        added.set_defaults(command=run)
        return added

    run, load, gather, publish, watch = map(
        command, (_run, _ingest, _gather, _publish, _watch)
    )
    accepted = command(_accepted)
    gather.add_argument("--folder", required=True)
    for job in (run, load):
        job.add_argument(
            "--source", required=True, help="the feed the export comes from"
        )
        job.add_argument("--file", required=True, help="an export, or a folder of them")
        job.add_argument(
            "--full-snapshot", action="store_true", help="it lists all in force"
        )
    for job in (run, load, gather):
        job.add_argument(
            "--batch-id", help="give the id of an earlier run to repeat it"
        )
        job.add_argument(
            "--at", type=datetime.fromisoformat, help="the run's time, if not now"
        )
    for job in (run, load, gather, watch):
        job.add_argument(
            "--specs", help="YAML specs, in place of the source_specs table"
        )
    for job in (run, publish, accepted, watch):
        job.add_argument(
            "--accepted-types", help="a CSV file, in place of the input table"
        )
    watch.add_argument("stream", choices=["runs", "workbooks", *_ROW_STREAMS])
    watch.add_argument("--landing", required=True)
    watch.add_argument("--schedule", help="for 'runs': a table of the runs to expect")
    watch.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )

    publish.add_argument(
        "--merge", action="store_true", help="merge new runs, do not rebuild"
    )
    accepted.add_argument(
        "--all-providers", action="store_true", help="with the audit reports"
    )
    command(_match).add_argument(
        "--previous-registry", help="search only the changes since it"
    )
    command(_check).add_argument("--batch-id")
    purge = command(_purge)
    purge.add_argument("--months", type=int, default=maintenance.RETENTION_MONTHS)
    purge.add_argument("--target", help="another warehouse to write to")
    query = command(_query)
    query.add_argument("name", choices=catalogue.all_queries(), metavar="NAME")
    query.add_argument("--output", help="a new folder for the result")
    for plain in (_audit, _curate, _history, _notify, _receipts, _replay, _compact):
        command(plain)
    return parser
