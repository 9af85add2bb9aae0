"""Ingest support tickets from exports and topics into a lake, index them and answer questions from them."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketlake.models.inference import EmbeddingModel
from ticketlake.models.replies import CallsFailed, ReplyLog
from ticketlake.operators import quality
from ticketlake.operators.answers import Agent
from ticketlake.operators.runs import summarize_runs
from ticketlake.plans import answering, catalog, configured, erasure, intake, lakehouse
from ticketlake.plans.indexing import ModelMismatch
from ticketlake.plans.lake import STORES, Lake
from ticketlake.plans.refresh import Refresh, RefreshFailed
from ticketlake.queries import (
    exports,
    indexing,
    messages,
    request_log,
    retrieval,
    runs,
    zones,
)
from ticketlake.session import build_session, create_local_df
from ticketlake.sources.tables import Table
from ticketlake.sources.topics import KafkaTopic, open_kafka_topic, open_topic
from ticketlake.streaming.ingest import ingest
from ticketlake.streaming.runner import StreamRun

log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (exports, messages, zones, runs, indexing, retrieval, request_log)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "source": {"help": "file or folder to read"},
    "destination": {"help": "folder to write; earlier output there is replaced"},
    "topic": {"help": "kafka://host:port/name, or a folder that stands for a topic"},
    "lake": {"help": "root folder of the lake"},
    "customer": {"help": "the customer's name, exactly as tickets have it"},
    "database": {
        "help": "catalog database that holds the tables bronze, silver and gold"
    },
    "--provider": {
        "default": "delta",
        "help": "table format of new tables; it must support MERGE INTO",
    },
    "--evidence": {
        "action": "store_true",
        "help": "also print the passages of each prompt with their scores",
    },
    "questions": {"nargs": "+", "metavar": "question"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that the queries command lists",
    },
    "--as-arrays": {
        "action": "store_true",
        "help": "each file holds one JSON array instead of JSON lines",
    },
    "--max-rows": {
        "type": int,
        "help": "take only the first records that have a description",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '10 seconds'"
    },
    "--batch-limit": {
        "type": int,
        "help": "the most Kafka messages, or files of a folder, in one batch",
    },
    "--check-dates": {
        "action": "store_true",
        "help": "also reject a created_at that is not an RFC 3339 date-time",
    },
    "--dead-letter-topic": {
        "help": "send rejects to kafka://host:port/name instead of the lake"
    },
    "--store": {
        "action": "append",
        "default": [],
        "metavar": "NAME=PATH",
        "help": f"keep a store outside the lake's folder: {', '.join(STORES)}",
    },
    "--namespace": {
        "default": "default",
        "help": "the deployment's name in stage events",
    },
    "--retries": {
        "type": int,
        "default": Refresh.retries,
        "help": "how often a failed task starts again",
    },
    "--retry-delay": {
        "type": float,
        "default": Refresh.retry_delay_seconds,
        "help": "seconds before it does",
    },
    "--update": {
        "action": "store_true",
        "help": "embed only texts that the index does not hold yet",
    },
    "--postings": {
        "action": "store_true",
        "help": "also store the postings, so that a search reads few texts",
    },
    "--rerank": {
        "choices": ("cross-encoder", "rating"),
        "default": "cross-encoder",
        "help": "what orders the hits",
    },
    "--concurrency": {
        "type": int,
        "default": 1,
        "help": "language-model calls in flight per task",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}
_Handler = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[_Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[_Handler], _Handler]:
    def register(handler: _Handler) -> _Handler:
        _COMMANDS[name] = (
            handler,
            (
                (*arguments, "--store", "--namespace")
                if "lake" in arguments
                else arguments
            ),
        )
        return handler

    return register


@_register_command("prepare", "source", "destination", "--max-rows", "--as-arrays")
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Convert a raw CSV export to JSON tickets."""
    intake.prepare_export(
        spark, args.source, args.destination, args.max_rows, args.as_arrays
    )


@_register_command("publish", "source", "topic", "--as-arrays")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish JSON tickets as messages keyed by ticket id."""
    intake.publish_files(args.source, open_topic(spark, args.topic), args.as_arrays)


@_register_command(
    "ingest",
    "topic",
    "lake",
    "--interval",
    "--batch-limit",
    "--check-dates",
    "--dead-letter-topic",
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate new messages, routing valid tickets to the landing table and the rest to the dead-letter queue."""
    lake = _open_lake(spark, args)
    stream = open_topic(spark, args.topic).stream(args.batch_limit)
    stream_config = StreamRun(lake.checkpoint("ingest"), args.interval)
    progress = ingest(
        stream,
        lake.landing,
        _open_dead_letter_queue(lake, args),
        stream_config,
        args.check_dates,
    )
    progress.query.awaitTermination()
    log.info(
        "landed %d tickets and rejected %d messages", progress.landed, progress.rejected
    )


@_register_command("replay", "lake")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair the lake's dead letters and write those that now pass validation to the landing table."""
    lake = _open_lake(spark, args)
    results_df = intake.replay_dead_letters(lake.dead_letters, lake.landing)
    results_df.groupBy(
        "error_before", results_df.error.alias("error_after")
    ).count().show(100)


@_register_command("load", "source", "lake", "--interval")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load a landing directory into bronze, silver and gold, with no quality gate."""
    lake = _open_lake(spark, args)
    stream_config = StreamRun(lake.checkpoint("load"), args.interval)
    lakehouse.stream_landing(lake, args.source, stream_config).awaitTermination()


@_register_command("load-catalog", "source", "database", "--provider")
def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load a landing directory into catalog tables using MERGE INTO. Requires Delta Lake or Iceberg."""
    catalog.load_landing(spark, args.source, args.database, args.provider)


@_register_command("export", "lake", "destination")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the gold table as JSON Lines files, overwriting the previous export."""
    lakehouse.export_gold(_open_lake(spark, args).gold, args.destination)


@_register_command("erase", "lake", "customer")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete a customer's tickets from bronze, silver, gold and the index."""
    erasure.erase_customer(_open_lake(spark, args), args.customer).show()


@_register_command("check", "lake")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the silver table meets all data quality expectations."""
    quality.enforce_expectations(_open_lake(spark, args).silver.read())


@_register_command("quarantine", "lake")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Move silver rows that fail the quality gate to a quarantine table so they do not block valid rows."""
    lakehouse.quarantine_silver(_open_lake(spark, args))


@_register_command("index", "lake", "--update", "--postings")
def _index(spark: SparkSession, args: Namespace) -> None:
    """Build the search index from the gold table."""
    lake = _open_lake(spark, args)
    build_index = lake.index.update if args.update else lake.index.rebuild
    build_index(lake.gold.read(), _get_embedding_loader(lake, keep_vectors=args.update))
    if args.postings:
        lake.index.add_postings()


@_register_command(
    "refresh",
    *(
        "topic",
        "lake",
        "--retries",
        "--retry-delay",
        "--batch-limit",
        "--update",
        "--postings",
        "--dead-letter-topic",
    ),
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest, merge the zones subject to the quality gate, export gold and build the index. Run it hourly."""
    lake = _open_lake(spark, args)
    refresh = Refresh(
        lake,
        open_topic(spark, args.topic),
        _get_embedding_loader(lake, keep_vectors=args.update),
        retries=args.retries,
        retry_delay_seconds=args.retry_delay,
        batch_limit=args.batch_limit,
        reuse_vectors=args.update,
        store_postings=args.postings,
        dead_letters=_open_dead_letter_queue(lake, args),
    )
    for attempt in refresh.run():
        log.info("%s, attempt %d: %s, from %d to %d rows", *attempt)


@_register_command("runs", "lake")
def _runs(spark: SparkSession, args: Namespace) -> None:
    """Show the latest runs of the refresh stages, with their status and duration."""
    stage_runs_df = summarize_runs(_open_lake(spark, args).events.read())
    stage_runs_df.orderBy(stage_runs_df.started_at.desc()).show(truncate=False)


@_register_command("ask", "lake", "questions", "--rerank", "--evidence")
def _ask(spark: SparkSession, args: Namespace) -> None:
    """Answer the given questions from the index, and print each answer with its sources."""
    questions_df = create_local_df(
        spark, list(enumerate(args.questions)), "query_id bigint, question string"
    )
    for row in sorted(
        _build_agent(spark, args).answer(questions_df, args.evidence).collect()
    ):
        print(
            f"{row.question}\n  {row.answer}\n  from {', '.join(row.sources) or 'no ticket'}"
        )
        for passage in row.evidence if args.evidence else ():
            print(
                f"  {passage.rank}. {passage.chunk_id} ({passage.rerank_score}): {passage.text}"
            )


@_register_command(
    "answer", "lake", "source", "destination", "--rerank", "--concurrency"
)
def _answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a Parquet table of (query_id, question) rows, and store the answers with their sources."""
    answers = answering.answer_table(spark, args.destination)
    agent = _build_agent(
        spark, args, args.concurrency, answering.pending_reply_log(answers)
    )
    answering.answer_questions(spark.read.parquet(args.source), agent, answers)
    log.info("stored %d answers in %s", answers.count(), answers.parts()[-1].path)


@_register_command("superseded", "lake")
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded table versions for a retention job to delete."""
    for directory in _open_lake(spark, args).superseded():
        print(directory)


@_register_command("query", "name", "source", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a directory of existing tables."""
    result_df = QUERIES[args.name](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(
        spark,
        args.lake,
        args.namespace,
        dict(location.split("=", 1) for location in args.store),
    )


def _open_dead_letter_queue(lake: Lake, args: Namespace) -> Table | KafkaTopic:
    return (
        open_kafka_topic(lake.spark, args.dead_letter_topic)
        if args.dead_letter_topic
        else lake.dead_letters
    )


def _get_embedding_loader(
    lake: Lake, keep_vectors: bool
) -> Callable[[], EmbeddingModel]:
    """Return the configured embedding model loader. The model must match the index when reusing stored vectors."""
    model_loader = configured.get_embedding_model_loader(lake.spark)
    if keep_vectors:
        lake.index.check_model(model_loader)
    return model_loader


def _build_agent(
    spark: SparkSession,
    args: Namespace,
    concurrency: int = 1,
    reply_log: ReplyLog | None = None,
) -> Agent:
    lake = _open_lake(spark, args)
    return Agent(
        lake.index.load(),
        configured.get_language_model_loader(spark),
        _get_embedding_loader(lake, keep_vectors=True),
        (
            configured.get_rating_scorer(spark, reply_log)
            if args.rerank == "rating"
            else configured.get_cross_encoder_scorer(spark)
        ),
        concurrency=concurrency,
        replies=reply_log,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ticketlake", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketlake").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(
            build_session(
                settings=dict(setting.split("=", 1) for setting in args.conf)
            ),
            args,
        )
    except (
        quality.QualityGateError,
        RefreshFailed,
        ModelMismatch,
        CallsFailed,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
