"""Feature adoption, retention and event export jobs for Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from usagemill.export.delivery import Delivery, DeliveryError
from usagemill.export.job import export_csv
from usagemill.export.sender import DeliveryOptions
from usagemill.export.transport import (
    HttpTransport,
    MissingSettingError,
    api_key_from_environment,
)
from usagemill.plans.adoption_store import AdoptionStore
from usagemill.plans.backfill import backfill_adoption, backfill_cohorts
from usagemill.plans.build import ADOPTION_TABLE, COHORT_TABLE, run_build
from usagemill.plans.cohort_store import CohortStore
from usagemill.plans.erasure import erase_members
from usagemill.plans.member_store import MemberStore
from usagemill.plans.report import format_published_summary, run_report
from usagemill.quality.queries import stage_clean_sources
from usagemill.registry import discover_queries
from usagemill.session import create_session
from usagemill.sources.event_csv import HiddenFileError
from usagemill.sources.raw import (
    parquet_path,
    read_raw,
    read_raw_stream,
    resolve_source,
)
from usagemill.sources.schemas import (
    DAILY_METRICS,
    ERASURE_REQUESTS,
    FEATURE_EVENTS,
    MEMBERS,
    SESSIONS,
    MissingColumnError,
    RawTable,
)
from usagemill.storage.catalog import (
    DEFAULT_SCHEMA,
    register_table,
    open_schema_warehouse,
)
from usagemill.storage.commit_log import NO_VERSION, ConcurrentWriteError
from usagemill.storage.warehouse import NotPublishedError
from usagemill.storage.workspace import FolderInUseError, claim_folder
from usagemill.streaming.adoption import activation_job, adoption_job, first_use_job
from usagemill.streaming.closed_weeks import closed_weeks_job
from usagemill.streaming.csv_ingest import csv_ingest_job
from usagemill.streaming.engagement import daily_users_job, spells_job
from usagemill.streaming.export import export_job
from usagemill.streaming.job import StreamJob
from usagemill.streaming.retention import retention_job

SUCCESS, FAILURE = 0, 1
MAX_DISPLAY_ROWS = 50

Command = Callable[[argparse.Namespace], int]

_SINGLE_TABLE_STREAM_JOBS = {
    "adoption": (adoption_job, FEATURE_EVENTS),
    "first-use": (first_use_job, FEATURE_EVENTS),
    "closed-weeks": (closed_weeks_job, FEATURE_EVENTS),
    "daily-users": (daily_users_job, SESSIONS),
    "spells": (spells_job, DAILY_METRICS),
}
_STREAM_JOB_NAMES = (
    *_SINGLE_TABLE_STREAM_JOBS,
    "retention",
    "activation",
    "csv-ingest",
    "export",
)

# What a user can put right, and so is reported without a traceback.
_EXPECTED_ERRORS = (
    ConcurrentWriteError,
    DeliveryError,
    FolderInUseError,
    HiddenFileError,
    MissingColumnError,
    MissingSettingError,
    NotPublishedError,
)

logger = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(options)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return FAILURE


def _build(options: argparse.Namespace) -> int:
    """Store both fact tables and check them."""
    result = run_build(
        create_session(), options.source, options.schema, options.warehouse
    )
    _show_rows(result.checks)
    return SUCCESS if result.succeeded else FAILURE


def _summary(options: argparse.Namespace) -> int:
    """Print a summary of the published fact tables."""
    warehouse = open_schema_warehouse(
        create_session(), options.schema, options.warehouse
    )
    for row in (
        format_published_summary(warehouse).dropna().orderBy("line_no").collect()
    ):
        print(row.line)
    return SUCCESS


def _stage(options: argparse.Namespace) -> int:
    """Publish clean copies of the raw tables, and a quarantine of the other rows."""
    counts = stage_clean_sources(create_session(), options.source, options.location)
    _show_rows(
        counts.groupBy("source", "status").sum("n_rows").orderBy("source", "status")
    )
    return SUCCESS


def _report(options: argparse.Namespace) -> int:
    """Print the usage summary and write the data behind its charts."""
    _show_rows(run_report(create_session(), options.source, options.folder))
    return SUCCESS


def _export(options: argparse.Namespace) -> int:
    """Send event CSV files to the receiver named in the environment."""
    result = export_csv(
        create_session(),
        options.location,
        options.dry_run,
        state_folder=options.store,
        options=_build_delivery_options(
            options, stop_on_failure=not options.keep_going
        ),
    )
    if options.output:
        result.write.parquet(options.output)
    if options.dry_run:
        _show_rows(result.orderBy(desc("n_invalid"), "file_name"))
        return SUCCESS
    totals = count("*").alias("n_batches"), F.sum("n_events").alias("n_events")
    _show_rows(result.groupBy("last_status").agg(*totals))
    return SUCCESS if result.filter(~col("delivered")).isEmpty() else FAILURE


def _merge(options: argparse.Namespace) -> int:
    """Merge one load of the raw tables into the stored adoption, cohort and member tables."""
    spark = create_session()
    members, activity, events = (
        read_raw(spark, options.source, table)
        for table in (MEMBERS, DAILY_METRICS, FEATURE_EVENTS)
    )
    store = claim_folder(spark, options.store, "merge")
    AdoptionStore(spark, store).merge(events)
    CohortStore(spark, store).merge(members, activity)
    MemberStore(spark, store).upsert(members)
    return SUCCESS


def _erase(options: argparse.Namespace) -> int:
    """Take the members in the source's erasure requests out of a store of merged tables."""
    spark = create_session()
    requests = read_raw(spark, options.source, ERASURE_REQUESTS)
    adoption = AdoptionStore(spark, options.store)
    cohorts = CohortStore(spark, options.store)
    if adoption.history.version() == NO_VERSION:
        raise NotPublishedError(f"Nothing has been merged into {options.store}")
    members = MemberStore(spark, claim_folder(spark, options.store, "merge"))
    leftovers = erase_members(adoption, cohorts, requests).folders_to_delete
    leftovers += members.erase(requests)
    if leftovers:
        logger.error(
            "The tables are corrected. To finish, delete the unused folders listed here."
        )
        print(*leftovers, sep="\n")
    return FAILURE if leftovers else SUCCESS


def _backfill(options: argparse.Namespace) -> int:
    """Rebuild a range of weeks in a published fact table."""
    spark = create_session()
    weeks = (options.first_week, options.last_week)
    warehouse = open_schema_warehouse(spark, options.schema, options.warehouse)
    if options.table == "adoption":
        backfill_adoption(
            warehouse, read_raw(spark, options.source, FEATURE_EVENTS), *weeks
        )
        register_table(warehouse, ADOPTION_TABLE, options.schema)
    else:
        raw = (
            read_raw(spark, options.source, table) for table in (MEMBERS, DAILY_METRICS)
        )
        backfill_cohorts(warehouse, *raw, *weeks)
        register_table(warehouse, COHORT_TABLE, options.schema)
    return SUCCESS


def _stream(options: argparse.Namespace) -> int:
    """Keep a table current from the files that land in a source folder."""
    job = _create_stream_job(create_session(), options)
    job.start(options.every, options.partitions).awaitTermination()
    return SUCCESS


def _query(options: argparse.Namespace) -> int:
    """Run one of the listed queries."""
    result = discover_queries()[options.name](create_session(), options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_rows(result)
    return SUCCESS


def _list(options: argparse.Namespace) -> int:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
    return SUCCESS


def _create_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    source = resolve_source(options.source)
    store = claim_folder(spark, options.store, f"stream-{options.job}")

    def stream(table: RawTable) -> DataFrame:
        return read_raw_stream(
            spark, parquet_path(source, table), table, options.max_files
        )

    match options.job:
        case "retention":
            return retention_job(
                stream(DAILY_METRICS), read_raw(spark, source, MEMBERS), store
            )
        case "activation":
            return activation_job(stream(MEMBERS), stream(FEATURE_EVENTS), store)
        case "csv-ingest":
            return csv_ingest_job(spark, source, store, options.max_files)
        case "export":
            receiver = HttpTransport.from_environment(), api_key_from_environment()
            delivery = Delivery(
                spark, store, *receiver, _build_delivery_options(options)
            )
            return export_job(stream(FEATURE_EVENTS), delivery)
        case name:
            job, table = _SINGLE_TABLE_STREAM_JOBS[name]
            return job(stream(table), store)


def _build_delivery_options(
    options: argparse.Namespace, stop_on_failure: bool = True
) -> DeliveryOptions:
    return DeliveryOptions(
        senders=options.senders,
        pause_seconds=options.pause,
        max_attempts=options.attempts,
        stop_on_failure=stop_on_failure,
    )


def _show_rows(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="usagemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *shared: argparse.ArgumentParser
    ) -> Callable[..., argparse.Action]:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        subparser.set_defaults(command=run)
        return subparser.add_argument

    source = _build_source_parser()
    store = _build_store_parser()
    delivery = _build_delivery_parser()
    warehouse = _build_warehouse_parser()

    command(_build, source, warehouse)
    command(_summary, warehouse)

    add = command(_stage, source)
    add(
        "location",
        help="folder for the tables; read them as the source warehouse:<location>",
    )

    add = command(_report, source)
    add("--folder", help="folder for the chart data")

    add = command(_export, delivery)
    add(
        "location",
        help="a CSV file, a folder of them, or a .parquet archive of their lines",
    )
    add("--dry-run", action="store_true", help="validate the files and send nothing")
    add("--store", help="folder for receipts and rejected records; reuse it to resume")
    add(
        "--keep-going",
        action="store_true",
        help="keep refused batches for later and go on",
    )
    add(
        "--output",
        help="write all receipts, or the whole dry-run report, into this new folder",
    )

    command(_merge, source, store)
    command(_erase, source, store)

    add = command(_backfill, source, warehouse)
    add("--table", choices=("adoption", "retention"), default="adoption")
    add("first_week", type=date.fromisoformat, help="Monday of the first week")
    add("last_week", type=date.fromisoformat, help="Monday of the last week")

    add = command(_stream, source, store, delivery)
    add("job", choices=_STREAM_JOB_NAMES)
    add("--every", help="keep running at this interval, such as '5 minutes'")
    add("--max-files", type=int, help="most files per micro-batch")
    add("--partitions", type=int, help="state partitions, fixed by the first run")

    add = command(_query, source)
    add("name", choices=discover_queries(), metavar="name")
    add("--output", help="write the whole result as Parquet into this new folder")

    command(_list)
    return parser


def _build_source_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--source", help="a folder, catalog:<schema> or a jdbc: URL")
    return shared


def _build_warehouse_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="catalog schema of the tables"
    )
    shared.add_argument(
        "--warehouse", help="lasting folder of the tables; default: the schema's"
    )
    return shared


def _build_store_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--store", required=True, help="this job's own folder for tables and state"
    )
    return shared


def _build_delivery_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    default = DeliveryOptions()
    add = shared.add_argument_group("sending").add_argument
    add("--senders", type=int, default=default.senders, help="parallel connections")
    add(
        "--pause",
        type=float,
        default=default.pause_seconds,
        help="seconds between requests",
    )
    add("--attempts", type=int, default=default.max_attempts, help="tries per batch")
    return shared
