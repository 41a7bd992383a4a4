"""Load, transform and report on public-procurement data with Spark."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans import (
    chains,
    dashboard,
    extract,
    history,
    incremental,
    landing,
    marts,
    mirror,
    quality,
    raw_store,
    releases,
    transform,
)
from lotledger.plans.cleaning import Corrections
from lotledger.plans.periods import DAY_FIRST_FORMAT, ISO_FORMAT, parse_day
from lotledger.queries.catalog import Query, all_queries
from lotledger.reports import company, search, statistics
from lotledger.reports.filters import Selection
from lotledger.session import build_session
from lotledger.sources.named_files import read_csv_folder
from lotledger.sources.store import Store, Table
from lotledger.sources.tables import read_validated_table, stream_files
from lotledger.streaming import downloads, lots, records
from lotledger.streaming.runner import run_available_now

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# The input table of each stream.
STREAM_INPUTS = {
    "raw": "export_files",
    "spend": "export_files",
    "daily": "awarded_lots",
    "companies": "awarded_lots",
    "slices": "portal_records",
}


def run_extract(spark: SparkSession, args: Namespace) -> None:
    """Split portal records into numbered CSV exports by month, week or day."""
    extract.extract_backfill(
        _read_portal_records(spark, args), args.start, args.end, args.output
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Write the records in an exact date range as a single export."""
    extract.export_date_range(
        _read_portal_records(spark, args), args.first, args.last, args.name, args.output
    )


def run_land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate downloads and land the valid ones as numbered CSV files."""
    source = _resolve_downloads(spark, args)
    files = (
        read_csv_folder(spark, source).downloads if isinstance(source, str) else source
    )
    return landing.land_downloads(files, args.output).groupBy(landing.STATUS).count()


def run_transform(spark: SparkSession, args: Namespace) -> None:
    """Build the raw table and the fact table from CSV exports."""
    transform.transform(
        _resolve_downloads(spark, args),
        Store(spark, args.store),
        _build_corrections(args),
    )


def run_mirror(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write raw rows as plain, numbered CSV files and show the skipped file names."""
    report = mirror.write_mirror(_read_raw_rows(spark, args), args.output)
    return report.filter(report[landing.STATUS] != "written")


def run_scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load numbered CSV files into the raw table and show the files that produced no rows."""
    scan_result = mirror.scan_mirror(spark, args.folder)
    raw_store.write_raw(Store(spark, args.store), scan_result.rows)
    return scan_result.files.filter(scan_result.files[landing.STATUS] != "loaded")


def run_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine the raw rows that produce no lot, with a rejection reason for each."""
    store = Store(spark, args.store)
    rejected = store.write(
        quality.QUARANTINE, quality.find_rejected_rows(raw_store.read_raw(store))
    )
    return rejected.groupBy("reason").count()


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite reloaded months in the stored raw table."""
    reloads = read_validated_table(spark, args.reloads, "raw_reloads")
    raw_store.backfill_months(Store(spark, args.store), reloads, args.start, args.end)


def run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert reloaded files into the stored raw table."""
    reloads = read_validated_table(spark, args.reloads, "raw_reloads")
    raw_store.upsert_files(Store(spark, args.store), reloads)


def run_rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the fact table from the stored raw table and record the changes."""
    changes = transform.rebuild_facts(
        Store(spark, args.store), _build_corrections(args)
    )
    return changes.groupBy("change_type").count()


def run_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each contract's version history from the initial load and all reloads."""
    raw = read_validated_table(spark, args.first_load, "raw_contracts")
    reloads = read_validated_table(spark, args.reloads, "raw_reloads")
    return (
        history.write_contract_history(raw, reloads, Store(spark, args.store))
        .groupBy("ended_by")
        .count()
    )


def run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the fact table and the six marts and publish them atomically."""
    raw = _read_raw_rows(spark, args)
    corrections = _build_corrections(args)
    release = releases.publish_release(raw, args.as_of, args.location, corrections)
    return releases.describe_release(release)


def run_marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the six marts."""
    store = Store(spark, args.store)
    return marts.describe_marts(
        marts.refresh_marts(_read_lots(store, args), args.as_of, store)
    )


def run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the marts and the datasets for every report page."""
    store = Store(spark, args.store)
    datasets = dashboard.publish_dashboard(_read_lots(store, args), args.as_of, store)
    return dashboard.describe_data_sets(datasets)


def run_chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline from portal records to monthly statistics."""
    portal_records = _read_portal_records(spark, args)
    store = Store(spark, args.store)
    return chains.portal_to_statistics(
        portal_records,
        args.start,
        args.end,
        store,
        as_of=args.as_of,
        from_stage=args.from_stage,
    )


def run_search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the stored company directory by name or tax id."""
    return search.get_top_matches(
        _open_store_for_read(spark, args).read(marts.COMPANIES), args.term
    )


def run_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one company's published profile."""
    return dashboard.read_company_profile(Store(spark, args.store), args.tax_id)


def run_charts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the statistics charts broken down by type, using the stored daily mart."""
    selection = Selection(args.year, args.contract_type, args.publication_type)
    return statistics.build_type_charts(
        _open_store_for_read(spark, args).read(marts.BY_DATE), selection
    )


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table from the Parquet files added since the last run."""
    store = Store(spark, args.store)
    stream = stream_files(spark, args.inbox, STREAM_INPUTS[args.table])
    writers = {
        "raw": lambda: downloads.maintain_raw_table(stream, store),
        "spend": lambda: downloads.maintain_spend_mart(
            stream, incremental.YEAR_DIMS, store
        ),
        "daily": lambda: lots.maintain_contracts_by_date(stream, args.as_of, store),
        "companies": lambda: lots.maintain_companies(stream, store),
        "slices": lambda: records.maintain_slice_monitor(stream, store),
    }
    run_available_now(writers[args.table]())


def run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement on the stored tables."""
    store = _open_store_for_read(spark, args)
    store.create_views()
    if store.has(lots.COMPANY_CHANGES):
        lots.read_companies(store).createOrReplaceTempView(lots.COMPANIES_VIEW)
    return spark.sql(args.statement)


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    query = all_queries()[args.query]
    result = query(spark, args.data, **_build_filter_kwargs(query, args))
    return (
        Store(spark, args.save_in).write(Table(args.query), result)
        if args.save_in
        else result
    )


ARGUMENTS = {
    "records": {"help": "Parquet table of portal records"},
    "downloads": {
        "help": "folder of CSV files, or a table of downloads named *.parquet"
    },
    "raw": {
        "help": "store that holds the raw table, or a table of raw rows named *.parquet"
    },
    "first_load": {"help": "Parquet table of the raw rows before any reload"},
    "folder": {"help": "folder of CSV files that have a column row_number"},
    "location": {"help": "folder in which releases are published"},
    "reloads": {"help": "Parquet table of reloaded raw rows"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "data": {"help": "folder of input tables"},
    "store": {"help": "folder of the stored tables"},
    "output": {"help": "folder to write CSV files to"},
    "start": {"help": f"a day of the first month, {ISO_FORMAT}"},
    "end": {"help": f"a day of the last month, {ISO_FORMAT}"},
    "first": {"help": f"the first day, {DAY_FIRST_FORMAT}"},
    "last": {"help": f"the last day, {DAY_FIRST_FORMAT}"},
    "name": {"help": "name of the export"},
    "term": {"help": "part of a name, or the start of a tax id"},
    "tax_id": {"help": "the company's tax id, exactly as stored"},
    "statement": {"help": "a query that names tables of the store"},
    "table": {"choices": STREAM_INPUTS, "help": "what to keep up to date"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "see below",
    },
    "--lots": {"help": "Parquet fact table to read instead of the store's own"},
    "--as-of": {
        "type": parse_day,
        "help": f"the day that stands for now, {ISO_FORMAT}",
    },
    "--from-stage": {"choices": chains.STAGES, "default": chains.STAGES[0]},
    "--save-in": {
        "help": "store to write the whole result to, as a table of the query's name"
    },
    "--year": {
        "type": int,
        "action": "append",
        "help": "keep only this year; may be repeated",
    },
    "--contract-type": {
        "action": "append",
        "help": "keep only this type; may be repeated",
    },
    "--publication-type": {
        "action": "append",
        "help": "keep only this type; may be repeated",
    },
    "--tax-id": {"help": "answer for this company alone"},
    "--measure": {
        "choices": company.MEASURES,
        "help": "what a company's charts are sorted by",
    },
    "--published": {
        "action": "store_true",
        "help": "read the current release of that folder",
    },
    "--correct": {
        "choices": [field.name for field in fields(Corrections)],
        "action": "append",
        "help": "switch on an optional correction; may be repeated",
    },
}
COMMANDS: dict[str, tuple[Command, str]] = {
    "extract": (run_extract, "records start end output"),
    "export": (run_export, "records first last name output"),
    "land": (run_land, "downloads output"),
    "transform": (run_transform, "downloads store --correct"),
    "mirror": (run_mirror, "raw output"),
    "scan": (run_scan, "folder store"),
    "quarantine": (run_quarantine, "store"),
    "backfill": (run_backfill, "reloads start end store"),
    "upsert": (run_upsert, "reloads store"),
    "rebuild": (run_rebuild, "store --correct"),
    "history": (run_history, "first_load reloads store"),
    "publish": (run_publish, "raw location --as-of --correct"),
    "marts": (run_marts, "store --lots --as-of"),
    "dashboard": (run_dashboard, "store --lots --as-of"),
    "chain": (run_chain, "records start end store --as-of --from-stage"),
    "search": (run_search, "store term --published"),
    "profile": (run_profile, "store tax_id"),
    "charts": (
        run_charts,
        "store --year --contract-type --publication-type --published",
    ),
    "follow": (run_follow, "table inbox store --as-of"),
    "sql": (run_sql, "store statement --published"),
    "query": (
        run_query,
        "query data --year --contract-type --publication-type --tax-id --measure --save-in",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="lotledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    query_help = (
        f"  {name}\n      {query.__doc__}" for name, query in all_queries().items()
    )
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(query_help)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with an error on an invalid argument or a failed stage."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(2, f"lotledger {args.command}: {error}\n")
    if result is not None:
        result.show(args.rows, truncate=60)


def _read_portal_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_validated_table(spark, args.records, "portal_records")


def _resolve_downloads(spark: SparkSession, args: Namespace) -> DataFrame | str:
    if args.downloads.rstrip("/").endswith(".parquet"):
        return read_validated_table(spark, args.downloads, "export_files")
    return args.downloads


def _read_raw_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw.rstrip("/").endswith(".parquet"):
        return read_validated_table(spark, args.raw, "raw_contracts")
    return raw_store.read_raw(Store(spark, args.raw))


def _open_store_for_read(spark: SparkSession, args: Namespace) -> Store:
    open_store = releases.current_release if args.published else Store
    return open_store(spark, args.store)


def _read_lots(store: Store, args: Namespace) -> DataFrame:
    if args.lots:
        return read_validated_table(store.spark, args.lots, "awarded_lots")
    return store.read(transform.FACTS)


def _build_filter_kwargs(query: Query, args: Namespace) -> dict[str, object]:
    """Convert CLI filters to query keyword arguments, raising ``ValueError`` for unsupported ones."""
    query_params = inspect.signature(query).parameters
    kwargs = {"tax_id": args.tax_id, "measure": args.measure}
    # Company pages do not support a year filter, and rankings support only a year filter.
    years_in_selection = "selection" in query_params and "tax_id" not in query_params
    kwargs["years"], selection_years = (
        (None, args.year) if years_in_selection else (args.year, None)
    )
    if selection_years or args.contract_type or args.publication_type:
        kwargs["selection"] = Selection(
            selection_years, args.contract_type, args.publication_type
        )
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    if unsupported := sorted(kwargs.keys() - query_params.keys()):
        raise ValueError(f"{args.query} takes no {' and no '.join(unsupported)}")
    return kwargs


def _build_corrections(args: Namespace) -> Corrections:
    return Corrections(**dict.fromkeys(args.correct or (), True))
