"""Plans that analyze the trial logs of previous hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import trials
from gridcast.plans.defaults import Tables, open_catalog


def best_trial(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each study's best trial by training and by validation score, with its parameters."""
    return trials.best_trial(open_catalog(spark, tables).read("trials"))


def param_importance(
    spark: SparkSession, tables: Tables, criterion: str = "train_r2"
) -> DataFrame:
    """Return the fraction of score variance explained by each hyperparameter, per study."""
    return trials.param_importance(
        open_catalog(spark, tables).read("trials"), criterion
    )
