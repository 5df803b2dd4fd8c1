"""Plans for stored forecasts: latest values, constraints and error metrics."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.clock import RunClock
from gridcast.jobs.inputs import RolledUpInputs, RunInputs, load_all_actuals
from gridcast.operators import constraints, forecasts, sketches
from gridcast.operators.constraints import UPLIFT
from gridcast.plans.defaults import REPLAYED_RUN, Tables, open_catalog, open_run


def latest_forecasts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest value per model, unit and hour across reruns and overlapping horizons."""
    return forecasts.latest_forecasts(open_catalog(spark, tables).read("forecasts"))


def blend_forecasts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the mean and range of all models' latest forecasts per unit and hour."""
    return forecasts.blend_forecasts(open_catalog(spark, tables).read("forecasts"))


def _constrained_store(inputs: RunInputs, uplift: float) -> DataFrame:
    stored_forecasts = inputs.catalog.read("forecasts")
    return constraints.constrain_stored_runs(stored_forecasts, inputs.limits(), uplift)


def constrain_forecast(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    uplift: float = UPLIFT,
) -> DataFrame:
    """Clip negatives, interpolate suspect zeros and cap peaks in every stored forecast."""
    constrained = _constrained_store(open_run(spark, tables, clock), uplift)
    return constrained.select("gtp", "id_foreca", "load_time", "dt", "ceiling", "value")


def constraint_effect(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    uplift: float = UPLIFT,
) -> DataFrame:
    """Report how often constraints change each model's forecasts, with RMSE before and after."""
    inputs = RolledUpInputs.build(open_catalog(spark, tables), clock)
    return constraints.summarize_constraint_effect(
        _constrained_store(inputs, uplift), inputs.rolled_up
    )


def forecast_errors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each model's latest day-ahead forecast for each hour with the metered output."""
    catalog = open_catalog(spark, tables)
    return forecasts.forecast_errors(
        catalog.read("forecasts"), load_all_actuals(catalog)
    )


def regression_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute RMSE, MAE and R-squared for every stored model, per unit and fleet-wide."""
    return forecasts.regression_metrics(forecast_errors(spark, tables))


def calibrate_uplift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit the least-squares uplift factor for each model and unit."""
    return forecasts.calibrate_uplift(forecast_errors(spark, tables))


def fleet_imbalance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum over- and under-forecast energy per model and hour, and find the largest-error unit."""
    return forecasts.fleet_imbalance(forecast_errors(spark, tables))


def approx_error_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute approximate error quantiles per model and hour of day."""
    return sketches.error_quantiles(forecast_errors(spark, tables))
