"""Daily job: ingest today's weather, then publish tomorrow's forecast."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from gridcast.clock import RunClock
from gridcast.concurrency import run_concurrently
from gridcast.jobs.forecast import forecast_and_audit, report_forecast, train_ensemble
from gridcast.jobs.ingest import ingest_weather
from gridcast.jobs.inputs import ForecastInputs, RolledUpInputs, RunInputs
from gridcast.jobs.maintenance import StoredActuals
from gridcast.jobs.shared_history import SharedHistory, SharedInputs
from gridcast.model.boosting import PRODUCTION_PARAMS, BoostingParams
from gridcast.model.ensemble import Ensemble
from gridcast.model.features import unencodable_units
from gridcast.operators.constraints import UPLIFT
from gridcast.operators.forecasts import FORECAST_KEY
from gridcast.operators.replies import site_outcomes
from gridcast.operators.requests import failed_requests, plan_series_requests
from gridcast.operators.vintages import WEATHER_KEY
from gridcast.reporting import create_report
from gridcast.schemas import RUN_LOG
from gridcast.sources.catalog import Catalog
from gridcast.sources.journal import Journal
from gridcast.sources.tables import FileTable, small_frame
from gridcast.sources.weather_service import RecordedService, WeatherService


def open_run_log(spark: SparkSession, work_folder: str) -> FileTable:
    """Open the run log: one row of ingestion, training and forecast metrics per completed run."""
    return FileTable(spark, f"{work_folder}/log", RUN_LOG)


class DailyRun:
    """An idempotent daily run over a catalog's tables that can be resumed at any point.

    Responses, the forecast, reports and checkpoints are stored under ``work_folder``, keyed by run
    timestamp. Restarting with the same timestamp runs only the remaining steps, without refetching
    weather or appending duplicate rows. On completion, the run's metrics are appended to the run
    log (see ``open_run_log``).

    If ``service`` is omitted, the day's responses are read from the catalog's ``payloads`` table.
    If ``stored_actuals`` is given, that table is refreshed and used for the meter history, so only
    readings in the lookback window are scanned. If ``keep_model`` is set, the ensemble is saved to
    ``model_folder`` for scoring late-arriving weather. If ``history`` is given, the run reuses the
    actuals and weather that were loaded once for multiple runs.
    """

    def __init__(
        self,
        catalog: Catalog,
        clock: RunClock,
        work_folder: str,
        service: WeatherService | None = None,
        params: BoostingParams = PRODUCTION_PARAMS,
        uplift: float = UPLIFT,
        stored_actuals: StoredActuals | None = None,
        keep_model: bool = False,
        history: SharedHistory | None = None,
    ):
        self._catalog = catalog
        self._clock = clock
        self._service = service
        self._params = params
        self._uplift = uplift
        self._stored_actuals = stored_actuals
        self._history = history
        run_folder = f"{work_folder}/{clock.as_of:%Y%m%dT%H%M%S.%f}"
        self._journal = Journal(catalog.spark, run_folder)
        self.model_folder = f"{run_folder}/model" if keep_model else None
        self._log = open_run_log(catalog.spark, work_folder)
        self.report = create_report(catalog.spark, run_folder)

    def run(self) -> DataFrame:
        """Run all remaining steps and return the published forecast."""
        ingest_metrics = self.store_weather()
        forecast = self.publish_forecast()
        forecast_metrics = self.report.figures["forecasts"]
        metrics = (
            ingest_metrics
            | self._dataset_figures()
            | {"run_instant": self._clock.as_of}
        )
        metrics |= {
            "forecast_rows": forecast_metrics["n_rows"],
            "forecast_units": forecast_metrics["n_units"],
        }
        log_entry = small_frame(self._catalog.spark, [metrics], RUN_LOG)
        self._journal.append_once("append-log", self._log, log_entry, [], "run_instant")
        return forecast

    def store_weather(self) -> dict[str, int]:
        """Fetch and append every site's next three days of weather; return ingestion metrics."""
        return self._journal.note_once("weather-figures", self._load_weather)

    def publish_forecast(self) -> DataFrame:
        """Train on the stored tables and append tomorrow's hourly forecast to the forecast table.

        Units whose weather fetch failed today fall back to the vintages stored on earlier days.
        """
        forecast = self._journal.compute_once("forecast", self._forecast)
        table = self._catalog.table("forecasts")
        self._journal.append_once(
            "append-forecast", table, forecast, FORECAST_KEY, "load_time"
        )
        report_forecast(forecast, self.report)
        return forecast

    def _recorded_service(self) -> RecordedService:
        bounds = (self._clock.midnight(), self._clock.as_of)
        return RecordedService(
            self._catalog.table("payloads").read_between("fetched_at", *bounds)
        )

    def _append_weather(self, weather_df: DataFrame) -> None:
        table = self._catalog.table("weather")
        self._journal.append_once(
            "append-weather", table, weather_df, WEATHER_KEY, "loadtime"
        )

    def _load_weather(self) -> dict[str, int]:
        sites = self._catalog.read("sites")
        aliases = self._catalog.read("aliases")
        requests = plan_series_requests(sites, [self._clock.run_date])
        service = self._service or self._recorded_service()
        responses = self._journal.compute_once(
            "replies", lambda: service.replies(requests)
        )
        sinks = self._append_weather, partial(
            self.report.add_findings, "rejected_replies"
        )
        validated, _ = run_concurrently(
            self._catalog.spark,
            lambda: ingest_weather(responses, sites, aliases, *sinks, self.report),
            lambda: self.report.add_findings(
                "failed_requests", failed_requests(requests, responses)
            ),
        )
        load_metrics = self.report.figures.get(f"weather of {self._clock.run_date}", {})
        return site_outcomes(validated, sites).first().asDict() | {
            "n_rejected": load_metrics.get("n_rejected", 0),
            "weather_rows": load_metrics.get("n_rows", 0),
            "weather_units": load_metrics.get("n_units", 0),
        }

    @cached_property
    def _inputs(self) -> RunInputs:
        """The run's input tables, as read after the day's weather has been stored."""
        if self._history:
            return SharedInputs(self._history, self._clock)
        if not (stored_actuals := self._stored_actuals):
            return ForecastInputs(self._catalog, self._clock)
        inputs = RunInputs(self._catalog, self._clock)
        stored_actuals.refresh(inputs)
        actuals = stored_actuals.read_for_forecast(self._clock)
        return RolledUpInputs(self._catalog, self._clock, inputs.meters, actuals)

    def _dataset_figures(self) -> dict[str, int]:
        def compute_metrics() -> dict[str, int]:
            unencoded_units = unencodable_units(self._inputs.horizon_hours)
            training_df = self._inputs.fitting_hours
            return {
                "fit_rows": training_df.count(),
                "n_unencoded": unencoded_units.count(),
            }

        return self._journal.note_once("dataset-figures", compute_metrics)

    def _forecast(self) -> DataFrame:
        spark = self._catalog.spark
        train = partial(train_ensemble, self._inputs, self._params)
        if self.model_folder:
            train = partial(Ensemble.load_or_train, spark, self.model_folder, train)
        run_forecast = partial(
            forecast_and_audit, self._inputs, train, self.report, self._uplift
        )
        return run_concurrently(spark, run_forecast, self._dataset_figures)[0]
