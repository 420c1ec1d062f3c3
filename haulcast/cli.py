"""Command-line interface for running daily pipeline steps individually, or any job by name."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from haulcast.catalog import jobs
from haulcast.functions.scoring import ScoreWeights
from haulcast.operators.readings import get_latest_run_date
from haulcast.operators.validation import build_validation_report
from haulcast.plans.ingestion import land_responses
from haulcast.plans.publishing import (
    compact_silver,
    publish_from_drops,
    publish_gold,
    publish_layers,
    republish,
)
from haulcast.plans.refresh import STEPS, refresh_layers
from haulcast.schemas import CITIES_SCHEMA, FACT_SCHEMA, RESPONSES_SCHEMA, ROUTES_SCHEMA
from haulcast.session import SETTINGS_PREFIX, build_session, get_setting
from haulcast.sources import bronze
from haulcast.sources.daily_table import ROWS_PER_FILE
from haulcast.sources.dimensions import build_city_dim, build_route_dim
from haulcast.sources.drop_zone import DropZone
from haulcast.sources.generator import generate_shipments
from haulcast.sources.lake import Lake
from haulcast.sources.parquet import scan_parquet
from haulcast.sources.star_schema import StarSchema
from haulcast.sources.weather_service import WeatherService

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("haulcast").setLevel(logging.INFO)
    args.command(args)


def list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in sorted(jobs().items()):
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a job on a directory of input tables, and show or write its result."""
    result_df = jobs()[args.job](_create_session(args), args.data_dir)
    _write_or_show(result_df, args.output)


def generate(args: argparse.Namespace) -> None:
    """Overwrite bronze shipments with synthetic data."""
    lake = _lake(args)
    spark = lake.spark
    routes = (
        scan_parquet(spark, args.routes, ROUTES_SCHEMA)
        if args.routes
        else build_route_dim(spark)
    )
    shipments = generate_shipments(routes, args.as_of, args.count, args.seed)
    bronze.write_shipments_csv(shipments, lake.bronze_shipments)


def refresh(args: argparse.Namespace) -> None:
    """Fetch the day's weather, then refresh bronze, silver and gold."""
    lake = _lake(args)
    spark = lake.spark
    shipments = lake.read_bronze_shipments()
    if args.responses:
        responses = scan_parquet(spark, args.responses, RESPONSES_SCHEMA)
        run_date = args.run_date or get_latest_run_date(responses)
    else:
        service = WeatherService.from_session(spark)
        run_date = args.run_date or service.today()
        cities_path = args.cities
        cities = (
            scan_parquet(spark, cities_path, CITIES_SCHEMA)
            if cities_path
            else build_city_dim(spark)
        )
        responses = land_responses(lake, cities, service, run_date)
    counts = refresh_layers(
        lake,
        responses,
        run_date,
        shipments=shipments,
        through=args.through,
        strict=args.strict,
    )
    print(json.dumps(counts))


def publish(args: argparse.Namespace) -> None:
    """Rebuild silver and gold from existing bronze data, or from CSV files with the same schema."""
    lake = _lake(args)
    shipments = bronze.scan_shipments_csv(
        lake.spark, args.shipments or lake.bronze_shipments
    )
    weather = bronze.scan_weather_csv(lake.spark, args.weather or lake.bronze_weather)
    # Overwriting silver deletes its data first, so fail fast on a file with the wrong format.
    for df in (shipments, weather):
        df.first()
    publish_layers(lake, shipments, weather)


def publish_drops(args: argparse.Namespace) -> None:
    """Rebuild silver and gold from unvalidated CSV files, quarantining invalid records."""
    lake = _lake(args)
    shipment_zone = DropZone(args.shipments, bronze.SHIPMENT_LAYOUT)
    publish_from_drops(
        lake, shipment_zone, DropZone(args.weather, bronze.WEATHER_LAYOUT)
    )
    lake.journal("gold").append(publish_gold(lake))


def load_star(args: argparse.Namespace) -> None:
    """Load silver into the star schema, preserving existing city, route and truck keys."""
    lake = _lake(args)
    StarSchema(lake).publish(
        scan_parquet(lake.spark, lake.silver, FACT_SCHEMA),
        scan_parquet(lake.spark, args.cities, CITIES_SCHEMA),
        scan_parquet(lake.spark, args.routes, ROUTES_SCHEMA),
    )


def compact(args: argparse.Namespace) -> None:
    """Compact the small files left in silver by append loads."""
    _write_or_show(compact_silver(_lake(args), args.facts_per_file), args.output)


def reweight(args: argparse.Namespace) -> None:
    """Rescore silver and gold with new weights, retaining the previous score for comparison."""
    weights = ScoreWeights(args.weather, args.route)
    republish(_lake(args), weights, args.change).show(truncate=False)


def validate(args: argparse.Namespace) -> None:
    """Report how well the risk score in gold tracks actual delays."""
    _write_or_show(build_validation_report(_lake(args).read_gold()), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haulcast")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("--lake", help="the folder that holds the layers")
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
        return subparser.add_argument

    add_command("jobs", list_jobs)

    add_argument = add_command("run", run)
    add_argument("job", choices=sorted(jobs()), metavar="job")
    add_argument("data_dir")
    add_argument("--output", help="a new folder for the result, as Parquet")

    add_argument = add_command("generate", generate)
    add_argument("--count", type=int, default=1000)
    add_argument("--seed", type=int, default=42)
    add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now())
    add_argument(
        "--routes", help="a Parquet table to use in place of the starter routes"
    )

    add_argument = add_command("refresh", refresh)
    add_argument(
        "--cities", help="a Parquet table to use in place of the starter cities"
    )
    add_argument(
        "--responses",
        help="a Parquet table of stored responses to use in place of fetching",
    )
    add_argument("--run-date", type=date.fromisoformat)
    add_argument(
        "--through", choices=STEPS, default=STEPS[-1], help="the last step to run"
    )
    add_argument(
        "--strict", action="store_true", help="fail on a missing or unreadable response"
    )

    add_argument = add_command("publish", publish)
    add_argument("--shipments", help="a CSV file or folder")
    add_argument("--weather", help="a CSV file or folder")

    add_argument = add_command("publish-drops", publish_drops)
    add_argument("shipments", help="a folder of shipment files")
    add_argument("weather", help="a folder of weather files")

    add_argument = add_command("load-star", load_star)
    add_argument("cities", help="a Parquet table of cities")
    add_argument("routes", help="a Parquet table of routes")

    add_argument = add_command("compact", compact)
    add_argument("--facts-per-file", type=int, default=ROWS_PER_FILE)
    add_argument("--output", help="a new folder for the report, as Parquet")

    add_argument = add_command("reweight", reweight)
    add_argument("change", help="a name for this change, under which it can be resumed")
    add_argument("--weather", type=float, required=True)
    add_argument("--route", type=float, required=True)

    add_argument = add_command("validate", validate)
    add_argument("--output", help="a new folder for the report, as Parquet")
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    options = dict(pair.split("=", 1) for pair in args.conf)
    if args.lake:
        options[f"{SETTINGS_PREFIX}lake.root"] = args.lake
    if SparkSession.getActiveSession():
        return SparkSession.builder.config(map=options).getOrCreate()
    return build_session(options=options)


def _lake(args: argparse.Namespace) -> Lake:
    spark = _create_session(args)
    if not get_setting(spark, "lake.root"):
        raise SystemExit(f"Give --lake, or set {SETTINGS_PREFIX}lake.root")
    return Lake.from_session(spark)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
