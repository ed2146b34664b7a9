"""Run the batch and streaming jobs from the command line."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from spokewise.catalog import all_queries
from spokewise.followers.network import resolve_user_names
from spokewise.followers.watched import filter_watched_users
from spokewise.functions.times import Period
from spokewise.jobs.distances import store_network_distances
from spokewise.jobs.follower_files import build_follower_graph, run_follower_report
from spokewise.jobs.graph_refresh import StationGraphTables
from spokewise.jobs.ride_files import build_station_graph, ingest_ride_files
from spokewise.jobs.ride_report import run_ride_report
from spokewise.jobs.ride_table import RideTable
from spokewise.rides.network import StationNetwork
from spokewise.sources.lines import stream_lines
from spokewise.sources.store import TableStore
from spokewise.sources.tables import RIDE_SCHEMA, SCHEMAS
from spokewise.streaming import rides as ride_streams
from spokewise.streaming.followers import start_watched_audiences

_RIDE_STREAM_JOBS = {
    "distinct-rides": ride_streams.start_distinct_rides,
    "busiest-stations": ride_streams.start_busiest_stations,
    "traffic-windows": ride_streams.start_traffic_windows,
    "quickest-neighbors": ride_streams.start_quickest_neighbors,
    "busy-spells": ride_streams.start_busy_spells,
}


def _read_rides(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``rides`` table from the store at ``path``, falling back to plain Parquet."""
    snapshot = TableStore(spark, path).snapshot()
    if "rides" in snapshot:
        return snapshot.read("rides", repeated_keys=True)
    return spark.read.schema(RIDE_SCHEMA).parquet(path)


def _build_names_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.range(1).select(
        explode(lit(args.name).cast("array<string>")).alias("name")
    )


def _run_ride_report(spark: SparkSession, args: Namespace) -> None:
    """Report the busiest, nearest and closest stations from ride CSV files."""
    run_ride_report(
        spark,
        args.input,
        args.output,
        args.anchor,
        Period(args.start, args.end),
        args.k,
    )


def _run_ingest_rides(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid rides from CSV files and quarantine rejected lines."""
    ingest_ride_files(spark, args.input, args.output)


def _run_station_graph(spark: SparkSession, args: Namespace) -> None:
    """Build and store the station graph from ride CSV files."""
    build_station_graph(spark, args.input, args.output)


def _run_distances(spark: SparkSession, args: Namespace) -> None:
    """Compute and store each station's distance from an anchor using parsed rides; rerun to resume."""
    network = StationNetwork(
        _read_rides(spark, args.rides),
        keep_unknown=args.keep_unknown,
        swap_axes=args.swap_axes,
    )
    store_network_distances(
        network, args.anchor, args.output, max_rounds=args.max_rounds
    )


def _run_load_rides(spark: SparkSession, args: Namespace) -> None:
    """Initialize an updatable ride table from parsed rides."""
    RideTable(spark, args.output).load(_read_rides(spark, args.rides))


def _run_merge_revisions(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet revisions into a ride table."""
    RideTable(spark, args.output).merge(spark.read.parquet(args.revisions))


def _run_refresh_graph(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the station and link tables from the new deliveries in a directory."""
    StationGraphTables(spark, args.output).refresh(args.deliveries)


def _run_follower_graph(spark: SparkSession, args: Namespace) -> None:
    """Build and store the follower graph from user and edge files."""
    build_follower_graph(spark, args.users, args.edges, args.output, strict=args.strict)


def _run_follower_report(spark: SparkSession, args: Namespace) -> None:
    """Report watched users' followers, out-degrees and depths from user and edge files."""
    names = _build_names_df(spark, args)
    run_follower_report(
        spark,
        args.users,
        args.edges,
        args.output,
        names,
        args.rounds,
        strict=args.strict,
    )


def _run_stream_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest ride CSV files as they land."""
    ride_streams.start_file_ingest(
        stream_lines(spark, args.input), args.output, every=args.every
    ).awaitTermination()


def _run_stream_rides(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a stream of Parquet ride files."""
    rides = spark.readStream.schema(RIDE_SCHEMA).parquet(args.rides)
    _RIDE_STREAM_JOBS[args.job](rides, args.output, every=args.every).awaitTermination()


def _run_stream_audiences(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update watched users' follower counts from a stream of Parquet edge files."""
    watched = filter_watched_users(
        resolve_user_names(spark.read.parquet(args.profiles)),
        _build_names_df(spark, args),
    )
    edges = spark.readStream.schema(SCHEMAS["follow_edges"]).parquet(args.edges)
    start_watched_audiences(
        edges, watched, args.output, every=args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run built-in queries on a dataset directory and store each result under the query's name."""
    queries = all_queries()
    with TableStore(spark, args.output).commit() as commit:
        for name in dict.fromkeys(args.query):
            commit.replace(name, queries[name](spark, args.dataset))


def _run_show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of the tables in a job's output directory."""
    snapshot = TableStore(spark, args.output).snapshot()
    for name in args.table or snapshot:
        print(name)
        snapshot.read(name).show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="spokewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in (*path_args, "output"):
            subparser.add_argument(path_arg, help="folder")
        return subparser

    report = add_command("ride-report", _run_ride_report, "input")
    report.add_argument("--anchor", required=True, help="station id to measure from")
    report.add_argument(
        "--start",
        required=True,
        type=datetime.fromisoformat,
        help="earliest start that counts",
    )
    report.add_argument(
        "--end",
        required=True,
        type=datetime.fromisoformat,
        help="latest end that counts",
    )
    report.add_argument("-k", type=int, default=10, help="rows per ranking")

    add_command("ingest-rides", _run_ingest_rides, "input")
    add_command("station-graph", _run_station_graph, "input")
    add_command("load-rides", _run_load_rides, "rides")
    add_command("merge-revisions", _run_merge_revisions, "revisions")
    add_command("refresh-graph", _run_refresh_graph, "deliveries")

    distances = add_command("distances", _run_distances, "rides")
    distances.add_argument("--anchor", required=True, help="station id to measure from")
    distances.add_argument(
        "--max-rounds", type=int, help="fail if the search needs more"
    )
    distances.add_argument(
        "--swap-axes", action="store_true", help="exchange latitude and longitude"
    )
    distances.add_argument(
        "--keep-unknown",
        action="store_true",
        help="treat all missing ids as one station",
    )

    follower_report = add_command(
        "follower-report", _run_follower_report, "users", "edges"
    )
    follower_report.add_argument(
        "--rounds", type=int, default=2, help="cap on the depth"
    )
    for follower_parser in (
        follower_report,
        add_command("follower-graph", _run_follower_graph, "users", "edges"),
    ):
        follower_parser.add_argument(
            "--strict", action="store_true", help="fail on a line with a bad id"
        )

    stream_rides = add_command("stream-rides", _run_stream_rides, "rides")
    stream_rides.add_argument("--job", required=True, choices=_RIDE_STREAM_JOBS)
    stream_audiences = add_command(
        "stream-audiences", _run_stream_audiences, "profiles", "edges"
    )
    for watchlist_parser in (follower_report, stream_audiences):
        watchlist_parser.add_argument(
            "--name", action="append", default=[], help="user name to watch; repeatable"
        )
    for stream_parser in (
        stream_rides,
        stream_audiences,
        add_command("stream-files", _run_stream_files, "input"),
    ):
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    query = add_command("query", _run_query, "dataset")
    query.add_argument(
        "query",
        nargs="+",
        choices=all_queries(),
        metavar="query",
        help="one of those below",
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in all_queries().items()
    )

    show = add_command("show", _run_show)
    show.add_argument("table", nargs="*", help="tables to print; all by default")
    show.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session configured by ``spark-submit``, or in a local session."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.builder.appName("spokewise").getOrCreate(), args)
