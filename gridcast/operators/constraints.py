"""Post-process raw predictions into forecasts within each plant's output limits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.functions.calendar import timestamp_ntz_literal
from gridcast.functions.metrics import rmse
from gridcast.functions.output import (
    cap_forecast,
    clip_negative,
    combine_envelopes,
    mask_suspect_zeros,
    scale_value,
)
from gridcast.operators.lookup import Lookup
from gridcast.operators.metering import non_null_actuals
from gridcast.operators.series import Series

# This model's id in the shared forecast store, and the factor applied to its predictions.
MODEL_ID = "27"
UPLIFT = 1.0


def build_output_limits(
    recent: DataFrame, seasonal: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Combine both envelopes and the capacity into one row per unit and hour of the day.

    The ``seasonal`` column is an array indexed by month. Predictions far outnumber limits, so the
    limits are combined first and the predictions need one join instead of three.
    """
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    combined_df = (
        recent.select("gtp", "hour", F.col("fact").alias("recent"))
        .unionByName(
            seasonal.select("gtp", "hour", "month", "fact"), allowMissingColumns=True
        )
        .unionByName(
            capacity.select("gtp", all_hours, "def_power"), allowMissingColumns=True
        )
    )
    monthly_maxima = [
        F.max(F.when(F.col("month") == month, F.col("fact"))) for month in range(1, 13)
    ]
    return combined_df.groupBy("gtp", "hour").agg(
        F.max("recent").alias("recent"),
        F.array(*monthly_maxima).alias("seasonal"),
        F.max("def_power").alias("def_power"),
    )


def attach_limits(df: DataFrame, limits: DataFrame, time_col: str) -> DataFrame:
    """Add ``ceiling`` and ``def_power`` to each row; either is null when unknown."""
    ceiling = combine_envelopes(
        F.col("recent"), F.element_at("seasonal", F.month(time_col))
    )
    joined_df = df.withColumn("hour", F.hour(time_col)).join(
        limits, ["gtp", "hour"], "left"
    )
    return joined_df.select(*df.columns, ceiling.alias("ceiling"), "def_power")


def constrain_forecast(predictions: Series, uplift: float = UPLIFT) -> DataFrame:
    """Scale, clip, interpolate and cap ``raw`` predictions. Limits must already be attached.

    Negative predictions become zero. A missing prediction, or a zero at an hour when the unit is
    known to produce, is flagged ``is_gap`` and linearly interpolated. ``value`` is then limited to
    ``cap``, the lesser of ``ceiling`` and capacity. Capping comes last so that interpolation uses
    uncapped values.
    """
    ceiling = F.col("ceiling")
    capacity = F.col("def_power")
    cleaned_value = mask_suspect_zeros(
        clip_negative(scale_value(F.col("raw"), uplift)), ceiling
    )
    masked_series = predictions.transform(
        lambda df: df.withColumn("trusted", cleaned_value)
    )
    interpolated_df = masked_series.interpolate_linear("trusted", into="filled")
    return interpolated_df.withColumns(
        {
            "is_gap": F.col("trusted").isNull(),
            "cap": F.least(ceiling, capacity),
            "value": cap_forecast(F.coalesce("filled", F.lit(0.0)), ceiling, capacity),
        }
    ).drop("trusted", "filled", "def_power")


def constrain_stored_runs(
    forecasts: DataFrame, limits: DataFrame, uplift: float = UPLIFT
) -> DataFrame:
    """Apply the constraints to all stored forecasts, with one series per run, unit and model."""
    raw_df = forecasts.withColumnRenamed("value", "raw")
    runs, limits_lookup = run_concurrently(
        forecasts.sparkSession,
        lambda: Series.split(raw_df, ["load_time", "gtp", "id_foreca"], "dt"),
        lambda: Lookup(limits),
    )
    runs_with_limits = runs.transform(
        lambda df: attach_limits(df, limits_lookup.rows, "dt")
    )
    return constrain_forecast(runs_with_limits.keep_greatest("raw"), uplift)


def format_forecast(
    df: DataFrame, loaded_at: datetime, model_id: str = MODEL_ID
) -> DataFrame:
    """Add the model id and the run's load time to each forecast row."""
    return df.withColumns(
        {"id_foreca": F.lit(model_id), "load_time": timestamp_ntz_literal(loaded_at)}
    )


def summarize_constraint_effect(
    constrained_df: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Count adjustments and compare raw and final RMSE, per model and hour of the day."""
    raw = F.col("raw")
    value = F.col("value")
    actual = F.col("fact")
    return (
        constrained_df.join(non_null_actuals(actuals), ["gtp", "dt"], "left")
        .groupBy("id_foreca", F.hour("dt").alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(raw < 0).alias("n_negative"),
            F.count_if("is_gap").alias("n_gaps"),
            F.count_if(value < raw).alias("n_lowered"),
            F.count(raw - actual).alias("n_paired"),
            rmse(raw - actual).alias("rmse_raw"),
            rmse(F.when(raw.isNotNull(), value - actual)).alias("rmse_final"),
        )
    )
