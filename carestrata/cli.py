"""Command-line interface. Each command runs one Spark job and can be called by a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from carestrata.catalogue import get_all_queries
from carestrata.dimensions.star import StarSchema
from carestrata.incremental import current
from carestrata.operators.checks import ChecksFailed
from carestrata.plans.build import build
from carestrata.plans.staging import STAGING_MODELS, STG_PATIENTS, STG_VISITS
from carestrata.plans.summary import SUMMARY
from carestrata.retention.purge import purge_expired
from carestrata.schemas import RAW_TABLES
from carestrata.session import build_session
from carestrata.sharing.export import export_summary
from carestrata.sharing.queries import SECRET_ENV_VAR
from carestrata.sources.deliveries import patient_json_loader, visit_csv_loader
from carestrata.sources.inputs import has_input, read_verified_input
from carestrata.sources.raw import append_raw, read_source, reload_sources
from carestrata.storage.folders import Folder
from carestrata.storage.warehouse import Warehouse
from carestrata.streaming import patients, visits
from carestrata.streaming.runner import read_landing_stream

# Distinguishes data quality failures from crashes (1) and usage errors (2).
EXIT_CHECKS_FAILED = 3

_RETIRED_EXPORTS = "_retired_exports"
_LOADERS = {"raw_patients": patient_json_loader, "raw_visits": visit_csv_loader}
_MERGES = {
    "current_patients": (
        "raw_patients",
        current.store_current_patients,
        current.merge_patients,
    ),
    "current_visits": (
        "raw_visits",
        current.store_current_visits,
        current.merge_visits,
    ),
}
_STREAMS = {
    visits.STAGED_VISITS: (visits.start_staging, ["raw_visits"]),
    visits.DISTINCT_VISITS: (visits.start_dropping_copies, ["raw_visits"]),
    visits.LOAD_MONITOR: (visits.start_load_monitor, ["raw_visits"]),
    patients.KEY_WARNINGS: (patients.start_key_checks, ["raw_patients"]),
    patients.LIVE_SUMMARY: (patients.start_summary, ["raw_patients", "raw_visits"]),
    patients.EARLY_VISITS: (
        patients.start_early_visits,
        ["raw_patients", "raw_visits"],
    ),
}

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carestrata").setLevel(logging.INFO)
    try:
        options.run(options)
    except ChecksFailed as exc:
        _log.error("%s", exc)
        return EXIT_CHECKS_FAILED
    return 0


def _load(options: argparse.Namespace) -> None:
    """Overwrite both raw tables from an input directory, along with the diagnosis codes if present."""
    warehouse = _open_warehouse(options)
    codes_table = "diagnosis_codes"
    reload_sources(warehouse, options.data_dir)
    if has_input(warehouse.spark, options.data_dir, codes_table):
        warehouse.raw.table(codes_table).replace(
            read_verified_input(warehouse.spark, options.data_dir, codes_table)
        )


def _append(options: argparse.Namespace) -> None:
    """Append a Parquet batch to a raw table, matching columns by name."""
    warehouse = _open_warehouse(options)
    batch_df = warehouse.spark.read.parquet(options.path).drop("arrival_id")
    if append_raw(warehouse, options.table, batch_df, options.batch_id) is None:
        _log.info("batch %s is already stored", options.batch_id)


def _load_files(options: argparse.Namespace) -> None:
    """Ingest a directory of source files: CSV into raw_visits, JSON Lines into raw_patients."""
    warehouse = _open_warehouse(options)
    loader = _LOADERS[options.table](warehouse)
    loader.load_folder(options.folder, options.whole_files)
    loader.outcomes.read().orderBy("loaded_at", "bad_records", ascending=False).show(
        truncate=False
    )


def _build(options: argparse.Namespace) -> None:
    """Publish the staging views, rebuild the summary and run its data quality checks."""
    build(
        _open_warehouse(options),
        options.report_only,
        options.retries,
        options.retry_delay,
    ).show(truncate=False)


def _merge(options: argparse.Namespace) -> None:
    """Merge a numbered Parquet batch into a current-state table, initializing it from the raw table if missing."""
    warehouse = _open_warehouse(options)
    source, init_fn, merge_fn = _MERGES[options.table]
    table = warehouse.analytics.table(options.table)
    if not table.exists():
        init_fn(table, read_source(warehouse, source))
    if not merge_fn(
        table, warehouse.spark.read.parquet(options.path), options.batch_id
    ):
        _log.info("batch %s is already merged", options.batch_id)


def _build_star(options: argparse.Namespace) -> None:
    """Initialize the star schema from the raw layer once, load any incremental batches and validate the keys."""
    if bool(options.batches) != bool(options.batch_id):
        raise SystemExit("give --batches and --batch-id together")
    warehouse = _open_warehouse(options)
    star = StarSchema(warehouse)
    codes = read_source(warehouse, "diagnosis_codes")
    raw_patients, raw_visits = (read_source(warehouse, name) for name in RAW_TABLES)
    star.load(
        "start",
        STG_PATIENTS.apply(current.current_patients(raw_patients)),
        STG_VISITS.apply(raw_visits),
        codes,
    )
    if options.batches:
        new_patients = current.get_latest_batch_patients(
            read_verified_input(warehouse.spark, options.batches, "new_patients")
        )
        new_visits = read_verified_input(warehouse.spark, options.batches, "new_visits")
        star.load(
            options.batch_id,
            STG_PATIENTS.apply(new_patients),
            STG_VISITS.apply(new_visits),
            codes,
        )
    star.check()


def _purge(options: argparse.Namespace) -> None:
    """Delete patients last active before the cutoff date and list stale directories that still contain their rows."""
    stale_paths = purge_expired(_open_warehouse(options), options.cutoff)
    if stale_paths:
        _log.warning(
            "the purge is complete only once the listed folders of earlier runs are removed"
        )
    print(*stale_paths, sep="\n")


def _stream(options: argparse.Namespace) -> None:
    """Update a table by streaming new files from <landing>/raw_patients and <landing>/raw_visits."""
    warehouse = _open_warehouse(options)
    start_query, sources = _STREAMS[options.table]
    streams = [
        read_landing_stream(
            warehouse.spark, f"{options.landing}/{name}", name, options.files
        )
        for name in sources
    ]
    start_query(warehouse, *streams, every=options.every).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    """Compact the batches or patches of a streamed or merged table into large files. Stop its writer first."""
    tables_by_name = {
        table.folder.name: table for table in _open_warehouse(options).stored_tables()
    }
    if options.table not in tables_by_name:
        raise SystemExit(f"the warehouse has no table {options.table}")
    tables_by_name[options.table].compact()


def _export(options: argparse.Namespace) -> None:
    """Export the summary to <folder>/current, pseudonymized with the key in $CARESTRATA_EXPORT_SECRET."""
    secret = os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise SystemExit(f"set {SECRET_ENV_VAR} first")
    warehouse = _open_warehouse(options)
    archive_dir = (
        Folder(warehouse.spark, options.retired)
        if options.retired
        else warehouse.root / _RETIRED_EXPORTS
    )
    export_summary(
        warehouse.analytics.read(SUMMARY),
        Folder(warehouse.spark, options.folder),
        secret,
        archive_dir,
    )


def _sql(options: argparse.Namespace) -> None:
    """Run one SQL statement on the warehouse's tables and views."""
    warehouse = _open_warehouse(options)
    # Recreate the staging views: without a metastore, they do not persist across sessions.
    for model in STAGING_MODELS:
        if warehouse.raw.table(model.source).exists():
            model.publish(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options.out)


def _list_superseded(options: argparse.Namespace) -> None:
    """List the directories of superseded table versions and retired exports for a retention job to delete."""
    warehouse = _open_warehouse(options)
    archive_dir = warehouse.root / _RETIRED_EXPORTS
    old_versions = {
        uri for table in warehouse.stored_tables() for uri in table.superseded()
    }
    for uri in sorted(
        old_versions | {(archive_dir / name).uri for name in archive_dir.names()}
    ):
        print(uri)


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on an input directory."""
    parameters = {
        name: getattr(options, name) for name in _get_default_params(options.query)
    }
    _write_or_show(
        options.query(build_session(), options.data_dir, **parameters), options.out
    )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, *options.schemas)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    elif df.columns:
        df.show(truncate=40)


def _get_default_params(query: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default not in (param.empty, None)
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_warehouse_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("warehouse", help="root folder of the warehouse")
        subparser.add_argument(
            "--schemas",
            nargs=3,
            default=[],
            metavar=("RAW", "STG", "ANALYTICS"),
            help="layer names",
        )
        return subparser

    add_warehouse_command("load", _load).add_argument("data_dir")

    append_parser = add_warehouse_command("append", _append)
    append_parser.add_argument("table", choices=RAW_TABLES)
    append_parser.add_argument("path")
    append_parser.add_argument(
        "--batch-id", help="a batch with this id is appended only once"
    )

    load_files_parser = add_warehouse_command("load-files", _load_files)
    load_files_parser.add_argument("table", choices=_LOADERS)
    load_files_parser.add_argument("folder")
    load_files_parser.add_argument(
        "--whole-files", action="store_true", help="reject a file that has any bad line"
    )

    build_parser = add_warehouse_command("build", _build)
    build_parser.add_argument(
        "--report-only", action="store_true", help="succeed even if a check fails"
    )
    build_parser.add_argument("--retries", type=int, default=1)
    build_parser.add_argument(
        "--retry-delay", type=float, default=60, metavar="SECONDS"
    )

    merge_parser = add_warehouse_command("merge", _merge)
    merge_parser.add_argument("table", choices=_MERGES)
    merge_parser.add_argument("path")
    merge_parser.add_argument(
        "--batch-id", required=True, help="a batch with this id is merged only once"
    )

    star_parser = add_warehouse_command("star", _build_star)
    star_parser.add_argument(
        "--batches",
        metavar="FOLDER",
        help="folder of inputs with new_patients and new_visits",
    )
    star_parser.add_argument(
        "--batch-id", help="batches with this id are loaded only once"
    )

    add_warehouse_command("purge", _purge).add_argument(
        "cutoff", type=date.fromisoformat
    )

    stream_parser = add_warehouse_command("stream", _stream)
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument("landing")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else catch up and stop",
    )
    stream_parser.add_argument("--files", type=int, help="most files per batch")

    add_warehouse_command("compact", _compact).add_argument(
        "table", choices=[*_STREAMS, *_MERGES]
    )

    export_parser = add_warehouse_command("export", _export)
    export_parser.add_argument("folder")
    export_parser.add_argument(
        "--retired",
        metavar="FOLDER",
        help="where the previous export goes; else into the warehouse",
    )

    sql_parser = add_warehouse_command("sql", _sql)
    sql_parser.add_argument("statement")
    _add_output_argument(sql_parser)

    add_warehouse_command("superseded", _list_superseded)
    add_query_subcommands(add_command("query", _query), get_all_queries())
    return parser


def add_query_subcommands(
    parser: argparse.ArgumentParser, queries: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Add one subcommand per query, exposing its parameters as options. The parsed ``run`` attribute is the handler."""
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(run=_query, query=query)
        subparser.add_argument("data_dir")
        _add_output_argument(subparser)
        for parameter, default in _get_default_params(query).items():
            is_list = isinstance(default, tuple)
            value_type = type(default[0] if is_list else default)
            subparser.add_argument(
                "--" + parameter.replace("_", "-"),
                type=date.fromisoformat if value_type is date else value_type,
                nargs="+" if is_list else None,
                default=default,
                help=f"default: {', '.join(map(str, default)) if is_list else default}",
            )


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--out",
        metavar="FOLDER",
        help="write all rows to this new Parquet folder; else show a few",
    )
