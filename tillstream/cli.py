"""Run the jobs from a shell or a scheduler: `python -m tillstream <command> --help`."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import DEFAULT_RATE
from tillstream.jobs import store as store_jobs
from tillstream.jobs.chain import run_chain
from tillstream.jobs.console import open_console, get_checkpoint_folder
from tillstream.jobs.cutover import CutoverJob
from tillstream.jobs.training import ModelFolder
from tillstream.models.risk import fraud_label
from tillstream.operators.messages import encode
from tillstream.plans.catalog import queries
from tillstream.schema import STORE_HEADER
from tillstream.session import build_session
from tillstream.sources.folder import Folder
from tillstream.sources.formats import read_csv
from tillstream.sources.inputs import stream_inbox_files
from tillstream.sources.pages import fetch_page, read_pages
from tillstream.sources.tables import PaymentStore, open_payment_snapshot
from tillstream.sources.topics import open_topic
from tillstream.streaming import monitors, totals
from tillstream.streaming.consumers import ArchiveJob, PrintingReplayJob
from tillstream.streaming.ingest import DeduplicatingIngestJob, PublishJob
from tillstream.streaming.job import BATCH_SECONDS, StreamJob
from tillstream.streaming.ledger import LedgeredStorageJob
from tillstream.streaming.scoring import ScoringJob
from tillstream.streaming.sessions import SessionJob
from tillstream.streaming.storage import ConsoleJob, StorageJob

LIVE_TABLES = {
    "daily-totals": totals.DailyTotalsJob,
    "daily-close": totals.DailyCloseJob,
    "status-windows": totals.StatusWindowsJob,
    "city-cards": totals.CityCardsJob,
    "merchant-errors": monitors.MerchantErrorMonitor,
    "resends": monitors.ResendMonitor,
    "retries": monitors.RetryMonitor,
    "post-fraud-use": monitors.PostFraudMonitor,
    "sessions": SessionJob,
}

# A command's options are the parameters of its function, after `spark`. Those without a default are required.
OPTIONS = {
    "inbox": {"help": "folder in which CSV deliveries land"},
    "export": {"help": "CSV file or folder with the transaction export"},
    "splittable": {
        "action": "store_true",
        "help": "no cell holds a line break, so tasks may share a large file",
    },
    "payments": {"help": "CSV file or folder with payments under the store header"},
    "topic": {"help": "kafka://host:port/name, or a folder that stands in for a topic"},
    "starting": {
        "choices": ["earliest", "latest"],
        "help": "where a subscription without saved progress begins",
    },
    "group": {"help": "consumer group, which goes on where its last run stopped"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "moment whose rate is used; now by default",
    },
    "floats": {
        "action": "store_true",
        "help": "compute and print amounts as 32-bit floats, as older stores have them",
    },
    "state": {"help": "folder for this job's progress and tables; reuse it to resume"},
    "store": {"help": "folder of the CSV payment store"},
    "shared": {"help": "folder of the store's shared copy"},
    "pages": {"help": "Parquet file or folder with the fetched rate pages"},
    "target": {"help": "folder to write to"},
    "rate": {"type": Decimal, "help": "VND per USD"},
    "model": {"help": "folder of one fraud model"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first date that is held out of training",
    },
    "cutover": {
        "type": date.fromisoformat,
        "help": "first date whose payments come from the topic",
    },
    "url": {"help": "address of the page that shows the rate"},
    "once": {
        "action": "store_true",
        "help": "process what is there and stop, instead of running every 6 seconds",
    },
    "seconds": {"type": float, "help": "time between batches"},
    "ledger": {"action": "store_true", "help": "keep an audit trail of the batches"},
    "table": {"choices": list(LIVE_TABLES), "help": "the live table"},
    "name": {
        "choices": list(queries()),
        "metavar": "NAME",
        "help": "a query that the command 'catalog' lists",
    },
    "data": {"help": "folder with the input tables"},
}


def _idempotency_key(path: str) -> str:
    """Return a short, deterministic key that prevents a table from loading the same path twice."""
    return f"file-{uuid.uuid5(uuid.NAMESPACE_URL, path)}"


def _now(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone, which matches the terminals' local time."""
    return spark.range(1).select(F.localtimestamp()).first()[0]


def _run_stream(
    job: StreamJob, source_df: DataFrame, once: bool, seconds: float = BATCH_SECONDS
) -> None:
    if once:
        job.drain(source_df)
    else:
        job.start(source_df, seconds).awaitTermination()


def publish_files(
    spark: SparkSession, inbox: str, topic: str, state: str, once: bool = False
) -> None:
    """Publish records from incoming CSV files to the topic."""
    _run_stream(
        PublishJob(Folder(spark, state), open_topic(spark, topic)),
        stream_inbox_files(spark, inbox),
        once,
    )


def publish_export(
    spark: SparkSession, export: str, topic: str, splittable: bool = False
) -> None:
    """Publish a CSV export of any size to the topic."""
    messages = encode(read_csv(spark, export, multiline=not splittable)).withColumn(
        "arrived_at", F.localtimestamp()
    )
    open_topic(spark, topic).publish(_idempotency_key(export), messages)


def ingest_files(
    spark: SparkSession, inbox: str, state: str, once: bool = False
) -> None:
    """Ingest incoming CSV files into a landing table, skipping duplicate files."""
    _run_stream(
        DeduplicatingIngestJob(Folder(spark, state)),
        stream_inbox_files(spark, inbox),
        once,
    )


def archive(spark: SparkSession, topic: str, state: str, once: bool = False) -> None:
    """Archive the topic's raw messages to `archive` under the state folder. The archive can be read as a topic."""
    _run_stream(
        ArchiveJob(Folder(spark, state)), open_topic(spark, topic).stream(), once
    )


def fetch_rate(spark: SparkSession, url: str, pages: str) -> None:
    """Fetch the exchange rate page once and append it to the pages table."""
    fetch_page(url, Folder(spark, pages))


def replay(
    spark: SparkSession,
    topic: str,
    state: str,
    group: str = "replay",
    once: bool = False,
) -> None:
    """Print the topic's raw messages, starting from the consumer group's checkpoint or the earliest offset."""
    job = PrintingReplayJob.from_earliest(
        get_checkpoint_folder(Folder(spark, state), _now(spark), group), group
    )
    _run_stream(job, open_topic(spark, topic).stream(), once)


def console(
    spark: SparkSession,
    topic: str,
    state: str,
    pages: str | None = None,
    rate: Decimal = DEFAULT_RATE,
    start: datetime | None = None,
    starting: str = "latest",
    group: str | None = None,
    once: bool = False,
) -> None:
    """Print the topic's payments, converted at the rate in --pages as of the start time, or at --rate if omitted."""
    source = open_topic(spark, topic)
    folder = Folder(spark, state)
    start = start or _now(spark)
    if not pages:
        job = ConsoleJob(get_checkpoint_folder(folder, start, group), rate)
        _run_stream(job, source.subscribe(job.folder, starting), once)
    elif run := open_console(
        source, read_pages(Folder(spark, pages)), folder, start, starting, group
    ):
        _run_stream(*run, once)
    else:
        raise SystemExit(1)


def store_payments(
    spark: SparkSession,
    topic: str,
    pages: str,
    store: str,
    state: str,
    starting: str = "earliest",
    ledger: bool = False,
    floats: bool = False,
    once: bool = False,
) -> None:
    """Append the topic's payments to the store, converted at the exchange rate as of their arrival time."""
    job_cls = LedgeredStorageJob if ledger else StorageJob
    page_source = partial(read_pages, Folder(spark, pages))
    job = job_cls(
        Folder(spark, state), PaymentStore(Folder(spark, store)), page_source, floats
    )
    _run_stream(job, open_topic(spark, topic).subscribe(job.folder, starting), once)


def release(
    spark: SparkSession, pages: str, store: str, state: str, floats: bool = False
) -> None:
    """Store the pending payments that store-payments deferred because no exchange rate was available."""
    page_source = partial(read_pages, Folder(spark, pages))
    StorageJob(
        Folder(spark, state), PaymentStore(Folder(spark, store)), page_source, floats
    ).release()


def backfill(
    spark: SparkSession,
    export: str,
    store: str,
    rate: Decimal = DEFAULT_RATE,
    splittable: bool = False,
) -> None:
    """Backfill the store with the payments in a full CSV export, overwriting any previous backfill."""
    store_jobs.backfill(
        read_csv(spark, export, multiline=not splittable), Folder(spark, store), rate
    )


def cut_over(
    spark: SparkSession,
    cutover: date,
    topic: str,
    pages: str,
    store: str,
    shared: str,
    state: str,
    export: str | None = None,
    rate: Decimal = DEFAULT_RATE,
) -> None:
    """Stream payments from the cutover date on, optionally backfill the rest, then refresh the snapshot and stats."""
    folder = Folder(spark, state)
    page_source = partial(read_pages, Folder(spark, pages))
    job = CutoverJob(
        folder / "storage", PaymentStore(Folder(spark, store)), page_source, cutover
    )
    if export:
        job.backfill(read_csv(spark, export), rate)
    job.drain(open_topic(spark, topic).stream()).publish(
        Folder(spark, shared), folder / "refresh"
    )


def adopt(spark: SparkSession, payments: str, store: str) -> None:
    """Idempotently append an existing payments CSV file to the store. The file must use the store's header."""
    PaymentStore(Folder(spark, store)).append(
        _idempotency_key(payments), read_csv(spark, payments, STORE_HEADER)
    )


def snapshot(spark: SparkSession, store: str, shared: str) -> None:
    """Overwrite the shared snapshot with the store's current contents."""
    store_jobs.publish_snapshot(
        PaymentStore(Folder(spark, store)), Folder(spark, shared)
    )


def report(spark: SparkSession, shared: str, target: str) -> None:
    """Rebuild the daily, monthly and yearly report from the shared snapshot."""
    shared_snapshot = open_payment_snapshot(Folder(spark, shared))
    if not shared_snapshot.exists():
        raise SystemExit(f"no shared copy has been published at {shared}")
    store_jobs.Report(Folder(spark, target)).follow(shared_snapshot)


def refresh(spark: SparkSession, store: str, state: str) -> None:
    """Refresh the stored statistics from the store's appends and backfill. Intended to run daily."""
    totals.StatisticsRefreshJob(Folder(spark, state)).refresh(
        PaymentStore(Folder(spark, store))
    )


def compact(spark: SparkSession, store: str, target: str) -> None:
    """Compact the store into a typed Parquet table partitioned by year and month."""
    source = PaymentStore(Folder(spark, store))
    if not source.exists():
        raise SystemExit(f"there is no store at {store}")
    store_jobs.CompactStore(Folder(spark, target)).rebuild(source.read())


def chain(spark: SparkSession, inbox: str, pages: str, state: str) -> None:
    """Run new CSV files through the pipeline (topic, store, snapshot) and print the report's yearly rows."""
    result = run_chain(
        stream_inbox_files(spark, inbox),
        partial(read_pages, Folder(spark, pages)),
        Folder(spark, state),
    )
    result.filter(F.col("level") == "year").orderBy("year").show()


def watch(
    spark: SparkSession,
    table: str,
    topic: str,
    state: str,
    starting: str = "earliest",
    seconds: float = BATCH_SECONDS,
    once: bool = False,
) -> None:
    """Run the streaming job that updates a live table from the topic."""
    job = LIVE_TABLES[table](Folder(spark, state))
    _run_stream(
        job, open_topic(spark, topic).subscribe(job.folder, starting), once, seconds
    )


def show(
    spark: SparkSession, table: str, state: str, target: str | None = None
) -> None:
    """Print the first rows of a live table, or write the full table as Parquet."""
    _write_or_show(LIVE_TABLES[table](Folder(spark, state)).result(), target)


def train(
    spark: SparkSession, export: str, model: str, cutoff: date, splittable: bool = False
) -> None:
    """Train the fraud model on an export's records before the cutoff date and print its holdout metrics."""
    records = read_csv(spark, export, multiline=not splittable).withColumn(
        "record_id", F.monotonically_increasing_id()
    )
    model_folder = ModelFolder(Folder(spark, model))
    model_folder.backtest(records, fraud_label(), cutoff)
    model_folder.quality.read().show()


def score(
    spark: SparkSession,
    topic: str,
    model: str,
    state: str,
    starting: str = "latest",
    once: bool = False,
) -> None:
    """Score the topic's transactions for fraud using a model saved by the train command."""
    job = ScoringJob(Folder(spark, state), ModelFolder(Folder(spark, model)).load())
    _run_stream(job, open_topic(spark, topic).subscribe(job.folder, starting), once)


def query(spark: SparkSession, name: str, data: str, target: str | None = None) -> None:
    """Run a named query on the input tables and print the first rows, or write the full result as Parquet."""
    _write_or_show(queries()[name](spark, data), target)


def catalog() -> None:
    """List the named queries."""
    for name, query_fn in queries().items():
        print(f"{name:30}{query_fn.__doc__}")


def _write_or_show(df: DataFrame, target: str | None) -> None:
    if target:
        df.write.parquet(target)
    else:
        df.show()


COMMANDS: list[Callable] = [
    *(
        publish_files,
        publish_export,
        ingest_files,
        archive,
        fetch_rate,
        replay,
        console,
    ),
    *(
        store_payments,
        release,
        backfill,
        cut_over,
        adopt,
        snapshot,
        report,
        refresh,
        compact,
        chain,
    ),
    *(watch, show, train, score, query, catalog),
]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Card payments on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name}",
                    required=required,
                    default=parameter.default,
                    **OPTIONS[name],
                )
    return parser


def main(argv: list[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    command(**options)
