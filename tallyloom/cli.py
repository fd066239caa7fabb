"""Command-line interface. Run ``python -m tallyloom COMMAND --help`` for details on each command."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.quality import DataQualityError
from tallyloom.plans.bank.scoring import score_customers, train_tuned_models
from tallyloom.plans.catalogue import jobs
from tallyloom.plans.exports import read_export
from tallyloom.plans.health.end_to_end import run_health
from tallyloom.plans.health.warehouse import SPLIT_COLUMNS, load_health_records
from tallyloom.plans.retail.end_to_end import run_retail
from tallyloom.plans.retail.mart import build_mart
from tallyloom.plans.retail.sheets import SHEET_TABLES, Sheets
from tallyloom.plans.trips.cleaning import read_quarters
from tallyloom.session import build_session
from tallyloom.sources.store import (
    RunMismatchError,
    TableExistsError,
    TableStore,
    open_run_store,
)
from tallyloom.sources.tables import RAW_SCHEMAS, raw_path, read_raw
from tallyloom.sources.warehouse import JdbcWarehouse, LakeWarehouse, Warehouse
from tallyloom.streaming.arrivals import FileStreamSource
from tallyloom.streaming.balances import start_balances
from tallyloom.streaming.trips import start_station_hours, start_trip_intake

STREAMING_JOBS = {
    "trip-intake": start_trip_intake,
    "station-hours": start_station_hours,
    "balances": start_balances,
}


def _parse_job_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _get_job_options(job: Callable) -> list[str]:
    return list(inspect.signature(job).parameters)[2:]


def _save_result(store: TableStore, name: str, result: DataFrame) -> str:
    """Save the result under the job name, unless the job has already saved it, and return the table name."""
    table = store.name_of(result) or name
    store.publish({table: result})
    return table


def _run_jobs(spark: SparkSession, options: argparse.Namespace) -> None:
    selected_jobs = {name: jobs()[name] for name in options.jobs}
    settings = dict(options.set)
    unknown_options = set(settings).difference(
        *map(_get_job_options, selected_jobs.values())
    )
    if unknown_options:
        raise SystemExit(
            f"None of these jobs has the option {', '.join(sorted(unknown_options))}."
        )
    store = open_run_store(spark, options.data, options.output)
    for name, job in selected_jobs.items():
        store.bind_options(
            name, **{option: settings.get(option) for option in _get_job_options(job)}
        )
        option_values = settings | {"output": options.output}
        job_kwargs = {
            option: option_values[option]
            for option in _get_job_options(job)
            if option in option_values
        }
        table = (
            name
            if store.has(name)
            else _save_result(store, name, job(spark, options.data, **job_kwargs))
        )
        store.read(table).show(truncate=False)
        print(
            store.export_csv(f"{name}_csv", store.read(table))
            if options.csv
            else store.path(table)
        )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    raw_df = read_export(
        spark, options.table, options.source, options.headers, options.line_breaks
    )
    raw_df.write.parquet(raw_path(options.data, options.table))


def _ingest_trips(spark: SparkSession, options: argparse.Namespace) -> None:
    trips = read_quarters(
        spark,
        dict(enumerate(options.quarters, start=1)),
        options.headers,
        options.line_breaks,
    )
    raw_df = trips.withColumnRenamed("trip_duration_seconds", "trip_duration")
    raw_df.write.parquet(raw_path(options.data, "bike_trips"))


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.location.startswith("jdbc:"):
        return JdbcWarehouse(
            spark, options.schema, options.location, options.connection, SPLIT_COLUMNS
        )
    return LakeWarehouse(spark, options.schema, options.location)


def _run_health_checks(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, options)
    report_store = TableStore(spark, options.output)
    run_health(
        warehouse, options.source, report_store, options.resume, options.line_breaks
    ).show(truncate=False)


def _train_churn(spark: SparkSession, options: argparse.Namespace) -> None:
    train_tuned_models(
        open_run_store(spark, options.data, options.models), options.data, options.trees
    )


def _score_churn(spark: SparkSession, options: argparse.Namespace) -> None:
    customers = read_raw(spark, options.data, "bank_customers")
    score_customers(TableStore(spark, options.models), customers).write.parquet(
        options.output
    )


def _load_sources(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, options)
    audit = load_health_records(
        warehouse, options.source, options.names, line_breaks=options.line_breaks
    )
    audit.show(len(options.names), truncate=False)
    if not audit.filter("status = 'failed'").isEmpty():
        raise SystemExit("Some sources could not be loaded.")


def _prepare_retail_run(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Sheets, TableStore]:
    sources = [options.sales, options.stores, options.events, options.holidays]
    sheets = Sheets.read(spark, *sources)
    store = TableStore(spark, options.output)
    store.bind_sources(dict(zip(SHEET_TABLES, sources)))
    return sheets, store


def _build_mart(spark: SparkSession, options: argparse.Namespace) -> None:
    build_mart(*_prepare_retail_run(spark, options), options.csv)


def _run_retail(spark: SparkSession, options: argparse.Namespace) -> None:
    run_retail(*_prepare_retail_run(spark, options), options.stop_after).show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    source = FileStreamSource(
        options.landing, options.files_per_batch, options.poll, options.state_partitions
    )
    STREAMING_JOBS[options.stream](spark, source, options.output).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action, summary: str, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(action=action)
        for path_option in path_options:
            command_parser.add_argument(
                f"--{path_option}", required=True, metavar="PATH"
            )
        return command_parser

    add_command("list", None, "List the jobs.")

    run = add_command(
        "run",
        _run_jobs,
        "Run jobs on a folder of raw tables and store their results.",
        "data",
        "output",
    )
    run.add_argument("jobs", nargs="+", choices=jobs(), metavar="JOB")
    run.add_argument(
        "--set",
        type=_parse_job_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option",
    )
    run.add_argument("--csv", action="store_true", help="also export the result as CSV")

    ingest = add_command(
        "ingest",
        _ingest,
        "Turn workbooks, zip archives or CSV into a raw table.",
        "source",
        "data",
    )
    ingest.add_argument("table", choices=RAW_SCHEMAS)
    trips = add_command(
        "ingest-trips",
        _ingest_trips,
        "Turn quarterly CSV exports into the raw table of trips.",
        "data",
    )
    trips.add_argument("quarters", nargs="+", metavar="EXPORT")
    for reader in (ingest, trips):
        reader.add_argument(
            "--headers",
            type=_read_json_file,
            metavar="FILE",
            help="JSON that maps headers to column names",
        )
        reader.add_argument(
            "--line-breaks",
            action=argparse.BooleanOptionalAction,
            help="whether CSV values hold any",
        )

    load = add_command(
        "load",
        _load_sources,
        "Load health CSV exports into a warehouse, or resume that.",
        "source",
        "location",
    )
    load.add_argument("names", nargs="+", metavar="NAME")
    health = add_command(
        "health",
        _run_health_checks,
        "Load health exports and store the reports.",
        "source",
        "location",
        "output",
    )
    health.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped run has finished",
    )
    for loader in (load, health):
        loader.add_argument("--schema", required=True)
        loader.add_argument(
            "--connection",
            type=_read_json_file,
            metavar="FILE",
            help="JSON options for a jdbc: location",
        )
        loader.add_argument(
            "--line-breaks",
            nargs="*",
            metavar="NAME",
            help="all the sources whose values hold any",
        )

    train = add_command(
        "train-churn",
        _train_churn,
        "Train and store the two tuned churn models.",
        "data",
        "models",
    )
    train.add_argument(
        "--trees", type=json.loads, metavar="JSON", help="other tree settings, by model"
    )
    add_command(
        "score-churn",
        _score_churn,
        "Score customers with the stored churn models.",
        "data",
        "models",
        "output",
    )

    retail_paths = ("sales", "stores", "events", "holidays", "output")
    mart = add_command(
        "mart",
        _build_mart,
        "Build the sales mart from four Parquet sources.",
        *retail_paths,
    )
    mart.add_argument("--csv", action="store_true", help="also export the mart as CSV")
    retail = add_command(
        "retail",
        _run_retail,
        "Build mart, clusters and forecast, or continue doing so.",
        *retail_paths,
    )
    retail.add_argument("--stop-after", choices=["mart", "clusters"])

    stream = add_command(
        "stream",
        _run_stream,
        "Process the Parquet files that arrive in a folder.",
        "landing",
        "output",
    )
    stream.add_argument("stream", choices=STREAMING_JOBS)
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--state-partitions", type=int)
    stream.add_argument(
        "--poll",
        metavar="INTERVAL",
        help="keep looking for files this often, as in '1 minute'",
    )
    return parser


def _list_jobs() -> None:
    for name, job in jobs().items():
        options = [option for option in _get_job_options(job) if option != "output"]
        print(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}",
            *(f"[{option}]" for option in options),
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.action is None:
        _list_jobs()
        return
    try:
        options.action(build_session(), options)
    except (DataQualityError, RunMismatchError, TableExistsError) as error:
        raise SystemExit(str(error)) from error
