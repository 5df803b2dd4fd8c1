"""Forecast tomorrow's hourly output of a fleet of plants, and report on the data behind it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.clock import RunClock
from gridcast.jobs.daily import DailyRun
from gridcast.jobs.inputs import RunInputs
from gridcast.jobs.maintenance import StoredActuals
from gridcast.jobs.tune import tune_model
from gridcast.model.tuning import SearchBudget
from gridcast.plans import (
    accuracy,
    datasets,
    forecasting,
    ingest,
    metering,
    models,
    searches,
    storage,
    streams,
    weather,
)
from gridcast.reporting import Report, create_report
from gridcast.session import create_session
from gridcast.settings import Settings

log = logging.getLogger(__name__)

_DATA_PLANS = (ingest, weather, metering, datasets, storage, streams)
_MODEL_PLANS = (models, searches, forecasting, accuracy)


def find_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public plan functions, keyed by name."""
    return {
        name: plan
        for module in _DATA_PLANS + _MODEL_PLANS
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def _daily(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    if not settings.work_folder:
        raise ValueError("a daily run needs a work_folder in the settings")
    clock = RunClock(args.as_of)
    actuals_path = settings.stored_actuals
    log.info("if this run stops, resume it with --as-of %s", args.as_of.isoformat())
    return DailyRun(
        settings.catalog(spark),
        clock,
        settings.work_folder,
        service=settings.service(clock),
        params=settings.current_params(spark),
        uplift=settings.uplift,
        stored_actuals=StoredActuals(spark, actuals_path) if actuals_path else None,
        keep_model=True,
    ).run()


def _resolve_search_budget(
    settings: Settings, args: argparse.Namespace
) -> SearchBudget:
    overrides = {
        name: getattr(args, name) for name in ("trials", "seconds", "patience")
    }
    return replace(
        settings.budget, **{k: v for k, v in overrides.items() if v is not None}
    )


def _tune(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    inputs = RunInputs(settings.catalog(spark), RunClock(args.as_of))
    report = (
        create_report(spark, settings.work_folder)
        if settings.work_folder
        else Report(spark)
    )
    return tune_model(inputs, _resolve_search_budget(settings, args), report)


def _run(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    """Run a plan with the settings its signature accepts, rejecting options it would ignore."""
    plan = find_plans()[args.plan]
    clock = RunClock(args.as_of)
    budget = _resolve_search_budget(settings, args)
    accepted_params = inspect.signature(plan).parameters.keys()
    for option in {"output", "database"} - accepted_params:
        if getattr(args, option):
            raise ValueError(f"{args.plan} takes no --{option}")
    if plan is storage.append_forecasts_database and not args.database:
        raise ValueError(f"{args.plan} needs the --database to publish to")
    output = args.output
    if plan is models.promote_tuned_settings:
        output = output or settings.promoted_settings
    report_folder = args.output or settings.work_folder
    arg_factories = {
        "clock": lambda: clock,
        "params": lambda: settings.current_params(spark),
        "uplift": lambda: settings.uplift,
        "budget": lambda: budget,
        "patience": lambda: budget.patience,
        "layout": lambda: settings.layout,
        "service": lambda: settings.service(clock),
        "database": lambda: args.database and settings.database(args.database),
        "output": lambda: output,
        "report": lambda: report_folder and create_report(spark, report_folder),
    }
    plan_kwargs = {
        name: arg_factories[name]() for name in arg_factories.keys() & accepted_params
    }
    return plan(spark, settings.catalog(spark), **plan_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    job_options = argparse.ArgumentParser(add_help=False)
    job_options.add_argument(
        "--settings", required=True, help="TOML file that locates the tables"
    )
    job_options.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the run instant, on the same wall clock as the stored times (default: now)",
    )
    job_options.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    search_options = argparse.ArgumentParser(add_help=False, parents=[job_options])
    search_options.add_argument("--trials", type=int, help="most trials of a search")
    search_options.add_argument("--seconds", type=float, help="time budget of a search")
    search_options.add_argument(
        "--patience", type=int, help="rounds without gain that end a fit"
    )

    parser = argparse.ArgumentParser(prog="gridcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name the plans and say what each does")

    daily = commands.add_parser(
        "daily", parents=[job_options], help="load weather, train and publish"
    )
    daily.set_defaults(job=_daily)

    tune = commands.add_parser(
        "tune", parents=[search_options], help="search the boosting parameters"
    )
    tune.set_defaults(job=_tune)

    run = commands.add_parser(
        "run", parents=[search_options], help="run one of the plans"
    )
    run.add_argument(
        "plan", choices=find_plans(), metavar="PLAN", help="a name from the list"
    )
    run.add_argument(
        "--output", help="folder for the tables that the plan itself keeps"
    )
    run.add_argument(
        "--database", help="which of the settings' databases the plan is to use"
    )
    run.set_defaults(job=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: plan.__doc__.splitlines()[0] for name, plan in find_plans().items()
        }
        sys.stdout.write(
            "".join(f"{name:26} {summary}\n" for name, summary in summaries.items())
        )
        return
    try:
        settings = Settings.load(args.settings)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {args.settings}: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridcast").setLevel(logging.INFO)
    result = args.job(create_session(f"gridcast {args.command}"), settings, args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
