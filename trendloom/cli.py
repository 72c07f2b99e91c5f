"""Trend, sentiment and topic analytics for streams of short public messages."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trendloom.catalog import all_queries
from trendloom.operators.lda import TopicSettings
from trendloom.operators.messages import parse_posts
from trendloom.operators.windows import SENTIMENT_WINDOWS, TOPIC_WINDOWS, Windows
from trendloom.plans.dashboard import LATEST_ROWS, ConsumerStore, Dashboard
from trendloom.session import create_session
from trendloom.sinks.batch_table import BatchSink, BatchTable
from trendloom.sinks.connector import Connector
from trendloom.sources.tables import SCHEMAS
from trendloom.sources.topics import Topic, open_topic, stream_files
from trendloom.sources.word_lists import english_stop_words, read_xml_lexicon, term_list
from trendloom.sources.workspace import work_area
from trendloom.streaming.jobs import run_together
from trendloom.streaming.listener import listener_job
from trendloom.streaming.sentiment import SENTIMENT_SCHEMA, sentiment_job
from trendloom.streaming.topic_windows import TOPIC_SCHEMA, topic_job

FILE_FORMATS = ("parquet", "orc", "json")
SENTIMENT_TABLE = "sentiment"
TOPIC_TABLE = "topics"
_OUTPUT_SCHEMAS = {SENTIMENT_TABLE: SENTIMENT_SCHEMA, TOPIC_TABLE: TOPIC_SCHEMA}


def _list_queries(_: argparse.Namespace) -> None:
    """Print the name and summary of every query."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run one query over a directory of tables."""
    spark = create_session()
    with work_area(spark):
        result = all_queries()[args.query](spark, args.tables)
        if args.output:
            result.write.format(args.format).save(args.output)
        else:
            result.show(args.rows, truncate=False)


def _read_word_list(spark: SparkSession, table: str, path: str) -> DataFrame:
    if table == "lexicon" and path.endswith(".xml"):
        return read_xml_lexicon(spark, path)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _open_topic_from_args(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return open_topic(spark, args.broker, args.topic, **dict(args.broker_option))


def _listen(args: argparse.Namespace) -> None:
    """Publish the feed's posts that match a tracked term to a topic."""
    spark = create_session()
    if args.raw:
        feed = parse_posts(stream_files(spark, args.feed, "payload string", "text"))
    else:
        feed = stream_files(spark, args.feed, SCHEMAS["posts"], args.format)
    if args.terms_table:
        terms = _read_word_list(spark, "track_terms", args.terms_table)
    else:
        terms = term_list(spark, args.terms)
    listener_job(feed, terms, _open_topic_from_args(spark, args), args.progress).run(
        args.trigger
    )


def _open_sink(spark: SparkSession, args: argparse.Namespace, table: str) -> BatchSink:
    if not args.connector:
        return BatchTable(spark, f"{args.store}/{table}", args.format, args.run_id)
    connector = Connector(args.connector, dict(args.connector_option), args.store)
    return connector.open(spark, table, _OUTPUT_SCHEMAS[table], args.run_id)


def _consume(args: argparse.Namespace) -> None:
    """Consume a broker topic and store sentiment per hashtag and LDA topics per window."""
    if args.no_sentiment and args.no_topics:
        raise SystemExit("--no-sentiment and --no-topics leave nothing to do")
    spark = create_session()
    topic = _open_topic_from_args(spark, args)
    jobs = []
    if args.lexicon:
        lexicon = _read_word_list(spark, "lexicon", args.lexicon)
        table = _open_sink(spark, args, SENTIMENT_TABLE)
        jobs.append(
            sentiment_job(topic, lexicon, table, Windows(*args.sentiment_windows))
        )
    if not args.no_topics:
        if args.stop_words:
            stop_words = _read_word_list(spark, "stop_words", args.stop_words)
        else:
            stop_words = english_stop_words(spark)
        table = _open_sink(spark, args, TOPIC_TABLE)
        settings = TopicSettings(args.n_topics, args.iterations, args.seed)
        windows = Windows(*args.topic_windows, in_panes=args.topic_panes)
        jobs.append(topic_job(topic, stop_words, table, windows, settings))
    run_together(jobs, args.trigger)


def _show_dashboard(args: argparse.Namespace) -> None:
    """Print the sentiment and topic sheets from the consumers' stored output."""
    spark = create_session()
    stores = (
        ConsumerStore(_open_sink(spark, args, table))
        for table in (SENTIMENT_TABLE, TOPIC_TABLE)
    )
    dashboard = Dashboard(spark, *stores, args.rows)
    while True:
        if dashboard.sentiment.is_ready():
            dashboard.sentiment_sheet().orderBy("hashtag").show(
                args.rows, truncate=False
            )
            dashboard.sentiment.skip_history()
        if dashboard.topics.is_ready():
            dashboard.topic_sheet(args.n_topics).orderBy("token").show(
                args.rows, truncate=False
            )
            dashboard.topics.skip_history()
        if args.every is None:
            return
        time.sleep(args.every)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _add_options(parser: argparse.ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_format(parser: argparse.ArgumentParser, subject: str) -> None:
    parser.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help=f"of {subject}"
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("topic", help="the topic's name")
    parser.add_argument(
        "--broker", required=True, help="kafka://host:port, or a folder of topics"
    )
    _add_options(parser, "--broker-option", "an option of Spark's Kafka or file source")
    parser.add_argument(
        "--trigger",
        help="such as '5 seconds'; without it, stop when nothing more is waiting",
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "query", choices=all_queries(), metavar="QUERY", help="see `list`"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    _add_format(parser, "the output")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _add_listen_arguments(parser: argparse.ArgumentParser) -> None:
    _add_stream_arguments(parser)
    parser.add_argument(
        "--feed", required=True, help="the folder in which files of posts arrive"
    )
    _add_format(parser, "the feed")
    parser.add_argument(
        "--raw", action="store_true", help="the feed is the platform's JSON lines"
    )
    parser.add_argument("--progress", required=True, help="the folder to resume from")
    terms = parser.add_mutually_exclusive_group(required=True)
    terms.add_argument("--terms", nargs="+", metavar="TERM", help="the terms to track")
    terms.add_argument("--terms-table", help="a Parquet table of the terms to track")


def _add_store_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder for the tables and progress"
    )
    _add_format(parser, "the tables")
    parser.add_argument(
        "--connector", help="the store's Spark connector, such as mongodb"
    )
    _add_options(
        parser, "--connector-option", "{table} in a value becomes the table's name"
    )


def _add_consume_arguments(parser: argparse.ArgumentParser) -> None:
    _add_stream_arguments(parser)
    _add_store_arguments(parser)
    parser.add_argument(
        "--run-id", type=int, default=1, help="a new id reads the topic again"
    )
    sentiment = parser.add_mutually_exclusive_group(required=True)
    sentiment.add_argument(
        "--lexicon", help="word scores, as a Parquet table or an XML file"
    )
    sentiment.add_argument(
        "--no-sentiment", action="store_true", help="store only topics"
    )
    parser.add_argument("--no-topics", action="store_true", help="store only sentiment")
    parser.add_argument(
        "--stop-words", help="a Parquet table; Spark's English list by default"
    )
    for name, defaults in (("sentiment", SENTIMENT_WINDOWS), ("topic", TOPIC_WINDOWS)):
        parser.add_argument(
            f"--{name}-windows",
            nargs=3,
            metavar=("LENGTH", "SLIDE", "WATERMARK"),
            default=(defaults.length, defaults.slide, defaults.watermark),
            help="default: %(default)s",
        )
    parser.add_argument(
        "--topic-panes", action="store_true", help="hold a waiting message once"
    )
    parser.add_argument("--n-topics", type=int, default=TopicSettings.n_topics)
    parser.add_argument("--iterations", type=int, default=TopicSettings.iterations)
    parser.add_argument("--seed", type=int, default=TopicSettings.seed)


def _add_dashboard_arguments(parser: argparse.ArgumentParser) -> None:
    _add_store_arguments(parser)
    parser.set_defaults(run_id=1)
    parser.add_argument(
        "--rows", type=int, default=LATEST_ROWS, help="how many rows to read"
    )
    parser.add_argument("--n-topics", type=int, default=TopicSettings.n_topics)
    parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep refreshing"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed `action` attribute is the selected subcommand's handler."""
    parser = argparse.ArgumentParser(prog="trendloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, action, add_arguments in (
        ("list", _list_queries, None),
        ("run", _run_query, _add_run_arguments),
        ("listen", _listen, _add_listen_arguments),
        ("consume", _consume, _add_consume_arguments),
        ("dashboard", _show_dashboard, _add_dashboard_arguments),
    ):
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        if add_arguments:
            add_arguments(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Counts, audits and model scores are reported through `logging`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.action(args)
