"""Command-line interface: `wardgrid SERVICE [RUN_DAY] --store NAME [options]`.

Each service maps to a job function, and its options are derived from that function's parameters.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from wardgrid.functions.amounts import check_count, check_share
from wardgrid.functions.codes import check_district
from wardgrid.functions.periods import check_day, check_month
from wardgrid.jobs import (
    cameras,
    chains,
    exchange,
    patrol,
    population,
    reports,
    safety,
    statistics,
)
from wardgrid.jobs.handover import install_models, pack_models
from wardgrid.jobs.history import scoring_history_job
from wardgrid.jobs.releases import safety_release_job
from wardgrid.jobs.requests import run_for_districts
from wardgrid.session import build_session
from wardgrid.sources.camera_service import CameraService
from wardgrid.sources.database import Database
from wardgrid.sources.reading import MissingInput
from wardgrid.sources.store import Store, check_store_name
from wardgrid.streaming.running import PERIOD_DIGITS
from wardgrid.streaming.service import STREAMS, run_stream

log = logging.getLogger(__name__)

SERVICES: dict[str, Callable] = {
    "monthly": chains.monthly_chain,
    "training-set": safety.safety_training_set_job,
    "scoring-history": scoring_history_job,
    "safety-models": safety.safety_model_training_job,
    "linear-models": safety.linear_baseline_models,
    "forward-validation": safety.safety_forward_validation,
    "women-models": cameras.women_model_training_job,
    "pack-models": pack_models,
    "install-models": install_models,
    "camera-inventory": cameras.camera_inventory_job,
    "daily": chains.daily_chain,
    "safety-index": safety.safety_index_job,
    "safety-areas": safety.safety_area_job,
    "safety-release": safety_release_job,
    "patrol-posts": patrol.patrol_posts_job,
    "camera-efficiency": cameras.camera_efficiency_job,
    "monitoring-hours": statistics.monitoring_hours_job,
    "monitoring-rate": statistics.monitoring_rate_job,
    "districts": run_for_districts,
    "report-statistics": statistics.report_statistics_job,
    "report-validation": reports.report_validation,
    "report-upsert": reports.report_upsert,
    "report-calendar": reports.load_report_calendar,
    "population-backfill": population.backfill_population,
    "population-load": population.load_population,
    "flow-profile": population.merge_flow_months,
    "import-training-set": exchange.training_file_exchange,
    "import-safety-mart": exchange.import_safety_mart,
    "export-marts": exchange.export_marts,
    "expire-marts": exchange.expire_marts,
    "stream": run_stream,
}


def _argparse_type(converter: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a converter so that argparse shows its error message for an invalid value."""

    def parse(text: str) -> object:
        try:
            return converter(text)
        except (ValueError, TypeError, OSError) as exc:
            raise argparse.ArgumentTypeError(str(exc)) from None

    return parse


def _json_config_type(kind: type) -> Callable[[str], object]:
    """Return an argparse type that loads a JSON connection config, keeping secrets off the command line."""
    return _argparse_type(
        lambda path: kind(**json.loads(Path(path).read_text(encoding="utf-8")))
    )


def _parse_data_source(text: str) -> object:
    return _json_config_type(Database)(text) if text.endswith(".json") else text


_parse_count = _argparse_type(lambda text: check_count(int(text)))
_parse_fraction = _argparse_type(lambda text: check_share(float(text)))

OPTIONS = {
    "data": dict(
        type=_parse_data_source,
        help="folder of the source tables, or a database's .json file",
    ),
    "district": dict(
        type=_argparse_type(check_district), help="run for this district alone"
    ),
    "districts": dict(
        type=_argparse_type(check_district), nargs="+", help="the districts to run for"
    ),
    "sample_size": dict(
        type=_parse_count, help="most rows of a district's training set"
    ),
    "positive_share": dict(
        type=_parse_fraction, help="share of the training rows that have any hazard"
    ),
    "boosting_rounds": dict(type=_parse_count, help="most trees of a safety model"),
    "danger_weight": dict(
        type=_parse_count, help="how many cells a dangerous one counts for"
    ),
    "base_year": dict(type=int, help="year whose population stands for a normal one"),
    "until": dict(help="stop the chain after this service"),
    "atomic": dict(
        action="store_true", help="change the three safety marts in one step"
    ),
    "packages": dict(help="folder of the districts' model packages"),
    "most_units": dict(type=int, help="stop after this many district-months"),
    "first": dict(type=_argparse_type(check_month), help="month to merge, as yyyyMM"),
    "last": dict(
        type=_argparse_type(check_month), help="last month to merge, if several"
    ),
    "inventory": dict(
        type=_json_config_type(CameraService), help="the inventory service's .json file"
    ),
    "database": dict(
        type=_json_config_type(Database), help="the target database's .json file"
    ),
    "stream": dict(choices=list(STREAMS), help="the table to keep current"),
    "arrivals": dict(help="folder in which files arrive, in one subfolder per table"),
    "every": dict(help="keep running, with a batch this often, such as '5 minutes'"),
    "period": dict(
        choices=list(PERIOD_DIGITS), help="what the stream's table is partitioned by"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardgrid", description="Public-safety analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="service", metavar="SERVICE", required=True)
    for name, job in SERVICES.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "run_day":
                subparser.add_argument(
                    "run_day", type=_argparse_type(check_day), help="as yyyyMMdd"
                )
            elif parameter.name in OPTIONS:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, **OPTIONS[parameter.name]
                )
        subparser.add_argument(
            "--store",
            required=True,
            type=_argparse_type(check_store_name),
            help="catalog database",
        )
        subparser.add_argument(
            "--store-location", help="folder for the store, if it is new"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one service. Exits with status 2 for invalid arguments and returns 1 for missing input."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardgrid").setLevel(logging.INFO)
    # Use a Hive metastore as the catalog so that the store persists after the process exits.
    spark = build_session(args["master"], {"spark.sql.catalogImplementation": "hive"})
    store = Store.open(spark, args["store"], args["store_location"])
    args |= {"spark": spark, "store": store}
    job = SERVICES[args["service"]]
    job_params = inspect.signature(job).parameters
    try:
        job(**{name: args[name] for name in job_params if args.get(name) is not None})
    except MissingInput as exc:
        log.error("%s", exc)
        return 1
    log.info("%s is finished", args["service"])
    return 0
