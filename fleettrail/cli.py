"""The command line: ``python -m fleettrail``, or ``spark-submit fleettrail/__main__.py`` on a cluster."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail import plans
from fleettrail.jobs import day_trees, exports, loading, map_site
from fleettrail.jobs.closing import DATASETS, DayCloser
from fleettrail.jobs.compaction import DailyArchives
from fleettrail.jobs.publishing import Publisher
from fleettrail.jobs.warehouse import Warehouse, report
from fleettrail.session import build_session, make_scratch_folder
from fleettrail.sinks.database import Database
from fleettrail.sources.folders import read_files, read_roster
from fleettrail.sources.messages import PINGS, STOPS
from fleettrail.sources.topics import FolderTopic, KafkaTopic
from fleettrail.streaming import subscribers
from fleettrail.streaming.monitors import CYCLE_SECONDS

_TOPIC_HELP = "a folder, or kafka://servers/name"
_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "--roster": {"required": True, "help": "text file with one vehicle id per line"},
    "--month": {
        "help": "yyyy-MM, if day folders are named by the day of the month alone"
    },
    "--whole-only": {"action": "store_true", "help": "map only whole speeds"},
    "--upgrade-placeholders": {
        "action": "store_true",
        "help": "let stop data replace placeholder trips",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the rows as Parquet instead of showing the first few",
    },
}


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch a feed for every listed vehicle and publish what is new in the responses."""
    publisher = Publisher(spark, args.warehouse)
    day = args.day or datetime.date.today()
    roster = read_roster(spark, args.roster)
    responses = publisher.collect(
        roster, {args.feed: args.url}, day, ask_all=not args.only_missing
    )
    send = publisher.publish_pings if args.feed == PINGS else publisher.publish_stops
    send(responses, _open_topic(spark, args.topic))


def resend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send published messages again under their own ids, as for a topic that was lost."""
    Publisher(spark, args.warehouse).resend(
        args.feed, _open_topic(spark, args.topic), args.days
    )


def subscribe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the warehouse up to date from one topic or both."""
    if not (args.pings or args.stops):
        raise SystemExit("Give --pings, --stops or both.")
    warehouse = Warehouse(spark, args.warehouse)
    every = {
        topic: None if args.once else f"{seconds} seconds"
        for topic, seconds in CYCLE_SECONDS.items()
    }
    if args.stops:
        stream = _open_topic(spark, args.stops).subscribe()
        query = subscribers.subscribe_to_stops(
            warehouse, stream, args.upgrade_placeholders, every[STOPS]
        )
        if args.once:
            query.awaitTermination()
    if args.pings:
        stream = _open_topic(spark, args.pings).subscribe()
        query = subscribers.subscribe_to_pings(
            warehouse, stream, read_roster(spark, args.roster), every=every[PINGS]
        )
        if args.once:
            query.awaitTermination()
    if not args.once:
        spark.streams.awaitAnyTermination()


def sync_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the warehouse and a database up to date from both topics. Credentials are as for to-database."""
    streams = (
        _open_topic(spark, address).subscribe() for address in (args.pings, args.stops)
    )
    every = None if args.once else f"{CYCLE_SECONDS[PINGS]} seconds"
    warehouse = Warehouse(spark, args.warehouse)
    roster = read_roster(spark, args.roster)
    query = subscribers.subscribe_to_both(
        warehouse, *streams, roster, every=every, database=Database(spark, args.url)
    )
    query.awaitTermination()


def load_trees(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a tree of stop pages and then one of ping files, and tell what each of their folders gave."""
    trees = (read_files(spark, root) for root in (args.stops, args.pings))
    roster = read_roster(spark, args.roster)
    _write_or_show(
        day_trees.load_directory_trees(
            Warehouse(spark, args.warehouse), *trees, roster
        ),
        args.save,
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of stop pages into trip, or of ping files into breadcrumb."""
    roster = read_roster(spark, args.roster) if args.roster else None
    files = read_files(spark, args.input, args.month)
    loading.load(
        Warehouse(spark, args.warehouse),
        args.table,
        files,
        roster,
        args.upgrade_placeholders,
    )


def merge_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the ping files of each day folder into one archive."""
    _write_or_show(
        DailyArchives(spark, args.output).compact(
            read_files(spark, args.input, args.month)
        ),
        args.save,
    )


def close_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Leave each day of the archives and facts as one current, compact copy. No other job may be writing."""
    files = read_files(spark, args.files, args.month) if args.files else None
    _write_or_show(
        DayCloser(Warehouse(spark, args.warehouse)).close(files, args.through),
        args.save,
    )


def day_path(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folder that holds the current copy of a closed day."""
    print(
        DayCloser(Warehouse(spark, args.warehouse)).current_path(args.dataset, args.day)
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one day's merged archive, unless it has been replayed before."""
    pings = DailyArchives(spark, args.archives).pings(args.day)
    roster = read_roster(spark, args.roster)
    loading.load_pings(
        Warehouse(spark, args.warehouse), pings, roster, label=f"archive-{args.day}"
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a SQL query over the tables breadcrumb and trip."""
    rows = Warehouse(spark, args.warehouse).sql(args.query)
    if args.map_file:
        map_site.publish_map(rows, args.map_file, args.whole_only)
    elif args.geojson and args.key:
        table = f"{make_scratch_folder(spark, 'maps')}/collections"
        documents = exports.export_query_result(
            rows, table, args.key, args.order, args.whole_only
        )
        exports.write_geojson_files(documents, args.key, args.geojson)
    elif args.geojson:
        exports.export_features(rows, args.geojson, args.whole_only)
    else:
        _write_or_show(rows, args.save)


def map_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn each saved .tsv query result in a folder into a GeoJSON document."""
    dumps = read_files(spark, args.input).filter(F.col("file_path").endswith(".tsv"))
    if args.by_name:
        map_site.publish_dumps(dumps, args.output, args.whole_only)
    else:
        _write_or_show(
            exports.export_dumps(dumps, args.output, args.whole_only).drop("geojson"),
            args.save,
        )


def map_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn one saved query result into a GeoJSON file of the given name."""
    map_site.publish_dump(spark, args.input, args.output, args.whole_only)


def map_tiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all facts as one small GeoJSON file per map tile and zoom."""
    map_site.publish_tiles(Warehouse(spark, args.warehouse).breadcrumbs(), args.output)


def to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy trips and facts into a database. Credentials come from FLEETTRAIL_DB_USER and FLEETTRAIL_DB_PASSWORD."""
    warehouse = Warehouse(spark, args.warehouse)
    report(
        "database loaded",
        Database(spark, args.url).load(
            warehouse.trips(), warehouse.breadcrumbs(args.dates)
        ),
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the batches of the main tables and list the files no longer needed. No other job may be writing."""
    warehouse = Warehouse(spark, args.warehouse)
    archives = (warehouse.ping_archive, warehouse.stop_archive, warehouse.dead_letters)
    for table in (warehouse.trip, warehouse.breadcrumb, warehouse.pings, *archives):
        table.compact()
        for pattern in table.replaced_files():
            print(pattern)
    for days in DayCloser(warehouse).datasets.values():
        for folder in days.superseded():
            print(folder)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan over a folder of Parquet tables."""
    plan = plans.catalogue()[args.plan]
    if args.output and "output" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{args.plan} writes no tables of its own; use --save to keep its result."
        )
    _write_or_show(
        (
            plan(spark, args.dataset, output=args.output)
            if args.output
            else plan(spark, args.dataset)
        ),
        args.save,
    )


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    parser = argparse.ArgumentParser(
        prog="fleettrail", description="Bus telemetry on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared_options: str, **settings
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, **settings
        )
        added.set_defaults(action=action)
        for option in shared_options:
            added.add_argument(option, **_OPTIONS[option])
        return added

    options = command(publish, "--warehouse", "--roster")
    options.add_argument("feed", choices=[PINGS, STOPS])
    options.add_argument(
        "url", help="the feed's address, with {vehicle} in place of the vehicle id"
    )
    options.add_argument("topic", help=_TOPIC_HELP)
    options.add_argument(
        "--day",
        type=datetime.date.fromisoformat,
        help="the day of the fetch; today by default",
    )
    options.add_argument(
        "--only-missing",
        action="store_true",
        help="ask only vehicles that have no answer that day",
    )

    options = command(resend, "--warehouse")
    options.add_argument("feed", choices=[PINGS, STOPS])
    options.add_argument("topic", help=_TOPIC_HELP)
    options.add_argument(
        "--days",
        nargs="+",
        type=datetime.date.fromisoformat,
        help="only those of these fetches",
    )

    options = command(subscribe, "--warehouse", "--roster", "--upgrade-placeholders")
    options.add_argument("--pings", metavar="TOPIC", help=_TOPIC_HELP)
    options.add_argument("--stops", metavar="TOPIC", help=_TOPIC_HELP)
    options.add_argument("--once", action="store_true", help="stop after catching up")

    options = command(sync_database, "--warehouse", "--roster")
    options.add_argument("pings", help=_TOPIC_HELP)
    options.add_argument("stops", help=_TOPIC_HELP)
    options.add_argument("url", help="JDBC URL")
    options.add_argument("--once", action="store_true", help="stop after catching up")

    options = command(load_trees, "--warehouse", "--roster", "--save")
    options.add_argument("stops", help="tree of day folders with stop pages")
    options.add_argument("pings", help="tree of day folders with ping files")

    options = command(load, "--warehouse", "--month", "--upgrade-placeholders")
    options.add_argument("table", choices=["trip", "breadcrumb"])
    options.add_argument("input", help="folder of files, or of day folders")
    options.add_argument(
        "--roster", help="text file with one vehicle id per line; needed for breadcrumb"
    )

    of_dumps = command(map_dumps, "--whole-only", "--save")
    of_dumps.add_argument(
        "--by-name",
        action="store_true",
        help="write <name>.geojson files instead of folders",
    )
    for options in (command(merge_days, "--month", "--save"), of_dumps):
        options.add_argument("input", help="folder to read")
        options.add_argument("output", help="folder to write")

    options = command(map_dump, "--whole-only")
    options.add_argument("input", help="the saved result")
    options.add_argument("output", help="the new .geojson file")

    command(map_tiles, "--warehouse").add_argument(
        "output", help="a new or empty folder"
    )

    options = command(close_days, "--warehouse", "--month", "--save")
    options.add_argument(
        "--files",
        metavar="FOLDER",
        help="the whole tree of saved ping files, to close as well",
    )
    options.add_argument(
        "--through",
        type=datetime.date.fromisoformat,
        default=datetime.date.max,
        help="the last day",
    )

    options = command(day_path, "--warehouse")
    options.add_argument("dataset", choices=DATASETS)
    options.add_argument("day", type=datetime.date.fromisoformat)

    options = command(replay, "--warehouse", "--roster")
    options.add_argument("archives", help="folder that merge-days wrote")
    options.add_argument("day", type=datetime.date.fromisoformat)

    options = command(sql, "--warehouse", "--save", "--whole-only")
    options.add_argument("query")
    options.add_argument(
        "--geojson",
        metavar="FOLDER",
        help="write longitude, latitude and speed as map features",
    )
    options.add_argument(
        "--map-file", metavar="FILE", help="write them as one GeoJSON file of this name"
    )
    options.add_argument(
        "--key",
        nargs="+",
        metavar="COLUMN",
        help="with --geojson, write one whole map per key",
    )
    options.add_argument(
        "--order",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="the order of each map's features",
    )

    options = command(to_database, "--warehouse")
    options.add_argument("url", help="JDBC URL")
    options.add_argument(
        "--dates",
        nargs="+",
        metavar="DATE",
        help="replace only these service dates' facts",
    )

    command(compact, "--warehouse")

    listing = "\n".join(
        f"  {name}: {plan.__doc__.splitlines()[0]}"
        for name, plan in plans.catalogue().items()
    )
    options = command(
        run,
        "--save",
        epilog=f"plans:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.add_argument("plan", choices=plans.catalogue(), metavar="plan")
    options.add_argument("dataset", help="folder of <table>.parquet")
    options.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the plan writes; scratch space by default",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleettrail").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)


def _open_topic(spark: SparkSession, address: str) -> FolderTopic | KafkaTopic:
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.lstrip("/"))
    return FolderTopic(spark, address)


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=60)
