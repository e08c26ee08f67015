"""Command-line entry points of the streaming applications.

``python -m windvane.streaming.apps stats <brokers> <group_id> <topics> --output DIR --checkpoint DIR``
runs the sliding statistics on a Kafka subscription (topics comma-separated), printing up to 20 rows
every 2 seconds and appending header-less CSV files to ``--output``.

``python -m windvane.streaming.apps words <host> <port> --output DIR --checkpoint DIR`` counts the
words of each 1-second batch of lines received on a socket, printing up to ten counts per batch.

``python -m windvane.streaming.apps feed <brokers> <folder> --checkpoint DIR --rejects DIR`` publishes the
readings of one department from the ``;``-separated export files in a folder, in file and line order. It
sends what is there and stops, or goes on with ``--follow`` as files arrive.

``python -m windvane.streaming.apps exports <folder> --output DIR --checkpoint DIR --rejects DIR`` keeps a
table of observations and one of daily statistics current as export files arrive.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from windvane.plans.export import pick_department
from windvane.sinks.publishers import Publisher, folder_publisher, kafka_publisher
from windvane.sources.delimited import read_export_files
from windvane.sources.streams import kafka_messages, socket_lines
from windvane.streaming.exports import arriving_files, start_export_ingest
from windvane.streaming.feed import start_feed_export
from windvane.streaming.sliding import sliding_stats_stream, start_quarantine, start_sliding_stats
from windvane.streaming.words import start_word_counts, word_counts_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windvane.streaming.apps")
    jobs = parser.add_subparsers(dest="job", required=True)
    stats = jobs.add_parser("stats", help="sliding min, max and mean per department")
    stats.add_argument("brokers", help="comma-separated Kafka bootstrap servers")
    stats.add_argument("group_id", help="consumer group, used as the group id prefix")
    stats.add_argument("topics", help="comma-separated topics; a topic named twice is read once")
    stats.add_argument("--output", required=True, help="folder receiving header-less CSV results")
    stats.add_argument("--checkpoint", required=True, help="shared folder for stream checkpoints")
    stats.add_argument("--quarantine", help="folder receiving malformed records as Parquet; needed unless --on-error is fail")
    stats.add_argument("--length", default="10 seconds", help="length of the windows")
    stats.add_argument("--slide", default="2 seconds", help="time from one window's start to the next")
    stats.add_argument("--allowance", default="1 hour", help="lateness allowance of the watermark")
    stats.add_argument("--on-error", choices=["quarantine", "fail"], default="quarantine")
    stats.add_argument("--no-dedup", action="store_true", help="skip deduplication by record position")
    words = jobs.add_parser("words", help="word counts per 1-second batch")
    words.add_argument("host", help="host sending text lines")
    words.add_argument("port", type=int, help="port of the text socket")
    words.add_argument("--output", required=True, help="folder receiving header-less CSV counts")
    words.add_argument("--checkpoint", required=True, help="shared folder for stream checkpoints")
    feed = jobs.add_parser("feed", help="publish one department's readings from export files")
    feed.add_argument("brokers", help="comma-separated Kafka bootstrap servers; or folder:PATH to keep the messages in a folder")
    feed.add_argument("folder", help="folder or glob of export files")
    feed.add_argument("--department", help="exact name; by default one is drawn from the files present, by number of lines")
    feed.add_argument("--seed", type=int, default=42, help="seed of the draw")
    feed.add_argument("--topic", default="meteo")
    feed.add_argument("--partitions", type=int, help="partitions of the topic; each file then goes to one, which keeps its order")
    feed.add_argument("--checkpoint", required=True, help="shared folder for stream checkpoints")
    feed.add_argument("--rejects", required=True, help="folder receiving rejected files and bad lines")
    feed.add_argument("--follow", action="store_true", help="go on as files arrive")
    exports = jobs.add_parser("exports", help="observations and daily statistics from arriving export files")
    exports.add_argument("folder", help="folder or glob of export files")
    exports.add_argument("--output", required=True, help="folder receiving the tables observations and daily")
    exports.add_argument("--checkpoint", required=True, help="shared folder for stream checkpoints")
    exports.add_argument("--rejects", required=True, help="folder receiving rejected files and bad lines")
    exports.add_argument("--follow", action="store_true", help="go on as files arrive")
    return parser


def _publisher(args: argparse.Namespace) -> Publisher:
    if args.brokers.startswith("folder:"):
        return folder_publisher(args.brokers.removeprefix("folder:"))
    return kafka_publisher(args.brokers, args.topic, partitions=args.partitions)


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "stats" and args.on_error == "quarantine" and not args.quarantine:
        parser.error("--quarantine is needed unless --on-error is fail; malformed records would be lost")
    spark = SparkSession.builder.appName(f"windvane-{args.job}").getOrCreate()
    if args.job == "stats":
        messages = kafka_messages(spark, args.brokers, args.topics, args.group_id)
        stats = sliding_stats_stream(
            messages, args.topics, args.allowance, args.length, args.slide, on_error=args.on_error, deduplicate=not args.no_dedup
        )
        start_sliding_stats(stats, args.output, f"{args.checkpoint}/stats")
        if args.on_error == "quarantine":
            start_quarantine(messages, args.topics, args.quarantine, f"{args.checkpoint}/quarantine")
    elif args.job == "feed":
        department = args.department
        if department is None:
            department = pick_department(read_export_files(spark, args.folder).scan().accepted, args.seed).first()["dep"]
            print(f"Department: {department}")
        if department is None:
            parser.error("the line drawn has no department; name one with --department, or give another --seed")
        files = arriving_files(spark, args.folder)
        start_feed_export(files, department, _publisher(args), f"{args.checkpoint}/feed", args.rejects, available_now=not args.follow)
    elif args.job == "exports":
        start_export_ingest(
            arriving_files(spark, args.folder), f"{args.output}/observations", f"{args.checkpoint}/exports", args.rejects,
            f"{args.output}/daily", available_now=not args.follow,
        )
    else:
        counts = word_counts_stream(socket_lines(spark, args.host, args.port))
        start_word_counts(counts, args.output, f"{args.checkpoint}/words")
    spark.streams.awaitAnyTermination()  # a failure of either query ends the application
    return 0


if __name__ == "__main__":
    sys.exit(main())
