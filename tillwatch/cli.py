"""Command-line interface for running jobs, operating a shop's order pipeline and inspecting its data."""

import argparse
import logging
import signal
import time
from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.catalog import all_jobs
from tillwatch.operators.dashboard import PANEL_HEADINGS, compute_kpis, format_panel
from tillwatch.operators.screening import Rules
from tillwatch.runtime.workspace import temporary_steps
from tillwatch.schemas import SNAPSHOT_COLUMNS, STORED_ORDER
from tillwatch.session import build_session
from tillwatch.sources.shop import ShopStorage
from tillwatch.sources.tables import read_table, stream_table
from tillwatch.streaming.order_flow import OrderPipeline
from tillwatch.streaming.refresh import DEFAULT_REFRESH_SECONDS
from tillwatch.streaming.stage import DEFAULT_WAIT_SECONDS

SEED_TABLES = ("risk_countries", "stored_orders", "velocity_states")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a directory of input tables."""
    job = all_jobs()[options.job]
    spark = build_session()
    if options.keep_work:
        _write_or_show(job(spark, options.data), options)
    else:
        with temporary_steps():
            _write_or_show(job(spark, options.data), options)


def _run_flow(options: argparse.Namespace) -> None:
    """Run the order pipeline (intake, screening, storage and snapshot refresh) until interrupted."""
    spark = build_session()
    seed_dfs = {
        name: read_table(spark, options.data, name) for name in options.start_from
    }
    shop = ShopStorage(spark, options.shop, options.kafka_servers)
    shop.set_up(seed_dfs.get("risk_countries"), seed_dfs.get("stored_orders"))
    requests_df = stream_table(
        spark, options.data, "order_requests", options.batch_files
    )
    rules = Rules(options.order_limit, options.window_seconds, options.price_ceiling)
    pipeline = OrderPipeline(
        requests_df,
        shop,
        rules,
        options.approved_only,
        options.batch_rows,
        options.live_totals,
    )
    if "velocity_states" in seed_dfs:
        pipeline.worker.load_counters(seed_dfs["velocity_states"])
    if options.once:
        pipeline.catch_up()
    else:
        pipeline.run_until(
            _create_shutdown_event(), options.wait_seconds, options.refresh_seconds
        )
    shop.verify()


def _create_shutdown_event() -> Event:
    shutdown_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_event.set())
    return shutdown_event


def _set_risk(options: argparse.Namespace) -> None:
    """Add a country to the risk list or remove it; a running pipeline does not need a restart."""
    spark = build_session()
    update_df = spark.range(1, numPartitions=1).select(
        F.lit(time.time_ns()).alias("update_id"),
        F.lit(options.country_code).alias("country_code"),
        F.lit(options.action == "block").alias("is_risk"),
        F.current_timestamp().alias("changed_at"),
    )
    acknowledgement = _open_shop(options).risk_list.update(update_df).first()
    if acknowledgement is None:
        raise SystemExit("Rejected: a country code has two characters.")
    print(acknowledgement.asDict())


def _show_dashboard(options: argparse.Namespace) -> None:
    """Print the KPIs and dashboard panels from the published snapshots."""
    entries_df = _open_shop(options).snapshots.read()
    for df in (
        compute_kpis(entries_df),
        *(format_panel(entries_df, name) for name in PANEL_HEADINGS),
    ):
        df.show(options.rows, truncate=40)


def _serve_snapshot(options: argparse.Namespace) -> None:
    """Print or export a published snapshot; it is empty until the first refresh."""
    _write_or_show(_open_shop(options).snapshots.serve(options.name), options)


def _show_order(options: argparse.Namespace) -> None:
    """Look up one order in the order table."""
    _open_shop(options).store.look_up(options.order_id).select(
        *STORED_ORDER.names
    ).show(truncate=False, vertical=True)


def _run_sql(options: argparse.Namespace) -> None:
    """Run, time and archive a SQL query against the order table, registered as 'orders'."""
    shop = _open_shop(options)
    shop.store.register()
    _write_or_show(shop.reports.run({"sql": options.statement})["sql"], options)


def _compact(options: argparse.Namespace) -> None:
    """Compact the order table to one row per order and print the directories it no longer references."""
    store = _open_shop(options).store
    store.compact()
    print(*store.unused_folders(), sep="\n")


def _open_shop(options: argparse.Namespace) -> ShopStorage:
    return ShopStorage(build_session(), options.shop)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.save(options.output, options.format)
    else:
        result_df.show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    data_parser, shop_parser, display_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    shop_parser.add_argument(
        "--shop",
        required=True,
        help="folder of the shop's queues, tables and positions",
    )
    display_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_parser.add_argument(
        "--output", help="new folder for the whole result, which is then not printed"
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )

    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, *parents):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)
    run_parser = add_command(
        "run", _run_job, data_parser, display_parser, output_parser
    )
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run_parser.add_argument(
        "--keep-work",
        action="store_true",
        help="keep the queues, tables and models that the job makes",
    )
    _add_flow_options(add_command("flow", _run_flow, data_parser, shop_parser))
    risk_parser = add_command("risk", _set_risk, shop_parser)
    risk_parser.add_argument("action", choices=("block", "allow"))
    risk_parser.add_argument("country_code")
    add_command("dashboard", _show_dashboard, shop_parser, display_parser)
    add_command(
        "snapshot", _serve_snapshot, shop_parser, display_parser, output_parser
    ).add_argument("name", choices=SNAPSHOT_COLUMNS)
    add_command("order", _show_order, shop_parser).add_argument("order_id")
    add_command(
        "sql", _run_sql, shop_parser, display_parser, output_parser
    ).add_argument("statement")
    add_command("compact", _compact, shop_parser)
    return parser


def _add_flow_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--once", action="store_true", help="work off the waiting requests and exit")
    add(
        "--start-from",
        nargs="+",
        choices=SEED_TABLES,
        default=(),
        help="input tables to fill a new shop with",
    )
    add("--approved-only", action="store_true", help="store no blocked orders")
    add(
        "--order-limit",
        type=int,
        default=Rules.order_limit,
        help="orders that an account may place in a window",
    )
    add(
        "--window-seconds",
        type=int,
        default=Rules.window_seconds,
        help="length of that window",
    )
    add("--price-ceiling", type=float, help="block amounts above this; none by default")
    add(
        "--batch-files",
        type=int,
        help="request files per batch; all waiting ones by default",
    )
    add(
        "--batch-rows",
        type=int,
        help="about how many rows each stage handles at once; all waiting ones by default",
    )
    add(
        "--live-totals",
        action="store_true",
        help="update the snapshots from each batch, not from the whole table",
    )
    add(
        "--wait-seconds",
        type=float,
        default=DEFAULT_WAIT_SECONDS,
        help="time from one batch to the next",
    )
    add(
        "--refresh-seconds",
        type=float,
        default=DEFAULT_REFRESH_SECONDS,
        help="pause between snapshot refreshes",
    )
    add(
        "--kafka-servers",
        help="keep the two queues in Kafka instead of the shop's folder",
    )
