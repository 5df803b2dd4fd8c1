"""Declared schemas of the tables that the jobs read and write.

A generating unit is identified by its code, ``gtp``. All timestamps are timezone-naive wall-clock
times.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Weather series codes, in the order used by both requests and responses.
WEATHER_CODES = (
    "10u 10v dewp temp cape cdir cp dsrp e fdir hcc i10fg ilspf lcc lsp lspf mcc msl pev ptype "
    "rsn sd sf skt sp ssr ssrc ssrd ssrdc str strc strdc sund tcc tcw tcwv prec tprate uvb vis "
    "100u 100v 100s 100a 10s 10a"
).split()


def weather_column(code: str) -> str:
    """Return the column name for a weather series code."""
    return f"hres_{code}_frcst_geoobj"


WEATHER_COLUMNS = tuple(weather_column(code) for code in WEATHER_CODES)
SUNLIGHT = weather_column("ssrd")
CLOUD_COVER = weather_column("tcc")

BOOL = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_WEATHER_VALUES = dict.fromkeys(WEATHER_COLUMNS, DOUBLE)

SITES = columns(site_id=LONG, gtp=STRING)
ALIASES = columns(priority=LONG, src=STRING, dst=ArrayType(STRING))
PAYLOADS = columns(
    reply_id=LONG, site_id=LONG, fetched_at=TIME, status=INT, body=STRING
)
WEATHER = columns(gtp=STRING, datetime_msc=TIME, loadtime=TIME, **_WEATHER_VALUES)
REGISTRY = columns(gtp=STRING, def_power=DOUBLE)
POINTS = columns(id_point=LONG, pointname=STRING)
POINT_PARAMS = columns(id_pp=LONG, id_point=LONG, id_param=INT)
READINGS = columns(id_pp=LONG, dt=TIME, val=DOUBLE)
DENIED_UNITS = columns(gtp=STRING)
FORECASTS = columns(gtp=STRING, dt=TIME, id_foreca=STRING, load_time=TIME, value=DOUBLE)

SEARCH_PARAMETERS = {
    "reg_lambda": DOUBLE,
    "reg_alpha": DOUBLE,
    "colsample_bytree": DOUBLE,
    "subsample": DOUBLE,
    "learning_rate": DOUBLE,
    "max_depth": INT,
    "random_state": INT,
    "min_child_weight": INT,
}
TRIALS = columns(
    trial_id=LONG,
    study_id=LONG,
    trial=INT,
    **SEARCH_PARAMETERS,
    train_r2=DOUBLE,
    valid_r2=DOUBLE,
)

INPUTS = {
    "sites": SITES,
    "aliases": ALIASES,
    "payloads": PAYLOADS,
    "weather": WEATHER,
    "registry": REGISTRY,
    "points": POINTS,
    "point_params": POINT_PARAMS,
    "readings": READINGS,
    "denied_units": DENIED_UNITS,
    "forecasts": FORECASTS,
    "trials": TRIALS,
}

QUARANTINE = StructType([*PAYLOADS, *columns(verdict=STRING)])
WEATHER_BY_RUN = StructType([*columns(run_date=DATE), *WEATHER])
WEATHER_BY_REPLY = StructType([*columns(reply_id=LONG), *WEATHER])
NAMED_READINGS = StructType([*POINTS, *READINGS])
STORED_ACTUALS = columns(gtp=STRING, hour_start=TIME, dt=TIME, fact=DOUBLE)
NUMBERED_ACTUALS = columns(row_no=LONG, gtp=STRING, dt=TIME, fact=DOUBLE)
HOURLY_SUMS = columns(
    gtp=STRING, hour_start=TIME, dt=TIME, energy=DOUBLE, n_readings=LONG
)
SEASONAL_MAXIMA = columns(gtp=STRING, month=INT, hour=INT, fact=DOUBLE)
SEASONAL_ENVELOPE = StructType([*SEASONAL_MAXIMA, *columns(n_hours=LONG)])
TRAINING_ROWS = StructType(
    [*WEATHER, *columns(month=INT, hour=INT, def_power=DOUBLE, fact=DOUBLE)]
)
PREDICTIONS = columns(gtp=STRING, datetime_msc=TIME, loadtime=TIME, prediction=DOUBLE)
FORECAST_ERRORS = columns(
    id_foreca=STRING,
    gtp=STRING,
    dt=TIME,
    load_time=TIME,
    value=DOUBLE,
    fact=DOUBLE,
    error=DOUBLE,
)
DAILY_METRICS = columns(
    id_foreca=STRING,
    target_date=DATE,
    n_rows=LONG,
    n_units=LONG,
    rmse=DOUBLE,
    mae=DOUBLE,
)
RUN_LOG = columns(
    run_instant=TIME,
    n_loaded=LONG,
    n_failed=LONG,
    n_rejected=LONG,
    weather_rows=LONG,
    weather_units=LONG,
    fit_rows=LONG,
    n_unencoded=LONG,
    forecast_rows=LONG,
    forecast_units=LONG,
)
