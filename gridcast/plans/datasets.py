"""Plans that build the model's input datasets and profile them before training."""

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas
from gridcast.clock import RunClock
from gridcast.concurrency import run_concurrently
from gridcast.jobs.inputs import RunInputs
from gridcast.model import sampling
from gridcast.model.features import LABEL_COLUMN, drop_zero_target
from gridcast.operators import dataset_audit
from gridcast.operators.correlation import pairwise_correlation
from gridcast.operators.datasets import union_datasets
from gridcast.operators.vintages import WEATHER_KEY
from gridcast.plans.defaults import REPLAYED_RUN, Tables, open_catalog, open_run
from gridcast.reporting import Report


def build_datasets(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    report: Report | None = None,
) -> DataFrame:
    """Union the run's training and scoring sets. Use ``RunInputs`` to get them separately."""
    inputs = open_run(spark, tables, clock)
    combined, _ = run_concurrently(
        spark,
        lambda: union_datasets(inputs.training, inputs.scoring),
        lambda: inputs.report_repeated_registry_units(report or Report(spark)),
    )
    return combined.select("dataset", *schemas.TRAINING_ROWS.names)


def feature_matrix(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock = REPLAYED_RUN,
    report: Report | None = None,
) -> DataFrame:
    """Return the 50 features and the label for every row used in fitting or scoring."""
    inputs = open_run(spark, tables, clock)
    combined, _ = run_concurrently(
        spark,
        lambda: union_datasets(inputs.fitting_features, inputs.scoring_features),
        lambda: inputs.report_unencodable_units(report or Report(spark)),
    )
    return combined.select(
        "dataset", *WEATHER_KEY, "unit_code", "features", LABEL_COLUMN
    )


def split_train_validation(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Split the rows used in fitting 80/20 into training and validation sets."""
    return sampling.split_train_validation(open_run(spark, tables, clock).fitting_hours)


def bootstrap_resamples(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Return how many times each ensemble member samples each row used in fitting."""
    hours = open_run(spark, tables, clock).fitting_hours
    return sampling.bootstrap_resamples(hours.select(*WEATHER_KEY))


def fleet_coverage(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Report input coverage per unit to identify units scored without training data or capacity."""
    catalog = open_catalog(spark, tables)
    inputs = RunInputs(catalog, clock)
    return dataset_audit.fleet_coverage(
        sites=catalog.read("sites"),
        aliases=catalog.read("aliases"),
        denied_units=catalog.read("denied_units"),
        capacity=inputs.capacity,
        channels=inputs.meters.channels.rows,
        weather=inputs.loads,
        training=inputs.training_hours(clock.lookback_start),
        scoring=inputs.horizon_hours,
    )


def training_attrition(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Count each unit's past weather hours that are usable for training or dropped, by reason."""
    inputs = open_run(spark, tables, clock)
    actuals = inputs.actuals(clock.lookback_start)
    return dataset_audit.training_attrition(inputs.past_weather_hours, actuals)


def feature_correlation(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Compute pairwise correlations of weather series and output, excluding zero-output rows."""
    columns = [*schemas.WEATHER_COLUMNS, LABEL_COLUMN]
    nonzero_training = drop_zero_target(open_run(spark, tables, clock).training)
    return pairwise_correlation(nonzero_training, columns)


def unit_power_curves(
    spark: SparkSession, tables: Tables, clock: RunClock = REPLAYED_RUN
) -> DataFrame:
    """Fit a baseline linear regression of output on forecast solar radiation for each unit."""
    training = open_run(spark, tables, clock).training
    return dataset_audit.unit_power_curves(drop_zero_target(training))
