"""A fleet's table, service and model configuration, loaded from a TOML file.

Keep secrets out of the file: ``${NAME}`` in a token or connection setting is replaced with the
value of that environment variable.
"""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from gridcast import schemas
from gridcast.clock import RunClock
from gridcast.model.boosting import PRODUCTION_PARAMS, BoostingParams
from gridcast.model.promotion import PromotedSettingsStore
from gridcast.model.tuning import SearchBudget
from gridcast.operators.constraints import UPLIFT
from gridcast.sources.catalog import Catalog
from gridcast.sources.jdbc import Database, SqlTable
from gridcast.sources.tables import DailyTable, FileTable, Table
from gridcast.sources.upsert import UnitLayout
from gridcast.sources.weather_service import HttpService


def _substitute_env_vars(text: str) -> str:
    try:
        return Template(text).substitute(os.environ)
    except KeyError as exc:
        raise ValueError(f"the settings need the environment variable {exc}") from None


@dataclass(frozen=True)
class Settings:
    """The parsed settings file. See ``examples/fleet.toml`` for a description of each key."""

    folder: str
    work_folder: str | None = None
    stored_actuals: str | None = None
    promoted_settings: str | None = None
    uplift: float = UPLIFT
    model: Mapping[str, Any] = field(default_factory=dict)
    search: Mapping[str, Any] = field(default_factory=dict)
    streams: Mapping[str, Any] = field(default_factory=dict)
    tables: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    databases: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)
    weather_service: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> "Settings":
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def boosting(self) -> BoostingParams:
        return replace(PRODUCTION_PARAMS, **self.model)

    @property
    def budget(self) -> SearchBudget:
        return replace(SearchBudget(rounds=self.boosting.rounds), **self.search)

    @property
    def layout(self) -> UnitLayout:
        return UnitLayout(**self.streams)

    def current_params(self, spark: SparkSession) -> BoostingParams:
        """Return the latest promoted hyperparameters, falling back to the settings file."""
        if not self.promoted_settings:
            return self.boosting
        return PromotedSettingsStore(spark, self.promoted_settings).newest(
            self.boosting
        )

    def catalog(self, spark: SparkSession) -> Catalog:
        locations = {name: self._table(spark, name) for name in self.tables}
        return Catalog(spark, self.folder, **locations)

    def service(self, clock: RunClock) -> HttpService | None:
        """Return a client for the live weather service, or ``None`` if it is not configured."""
        if not self.weather_service:
            return None
        token = _substitute_env_vars(self.weather_service["token"])
        return HttpService(
            **{**self.weather_service, "token": token}, fetched_at=clock.as_of
        )

    def _table(self, spark: SparkSession, name: str) -> Table:
        schema = schemas.INPUTS[name]
        match self.tables[name]:
            case {"database": database, "name": sql_name, **options}:
                return SqlTable(
                    spark, self.database(database), sql_name, schema, **options
                )
            case {"path": path, "by_day": time_column, **rest} if not rest:
                return DailyTable(spark, path, schema, time_column)
            case {"path": path, **rest} if not rest:
                return FileTable(spark, path, schema)
        raise ValueError(
            f"table {name} needs a path, optionally by_day, or a database and a name"
        )

    def database(self, name: str) -> Database:
        if name not in self.databases:
            raise ValueError(f"the settings have no database {name}")
        config = self.databases[name]
        options = {
            key: _substitute_env_vars(str(value))
            for key, value in config.get("options", {}).items()
        }
        return Database(
            **{**config, "url": _substitute_env_vars(config["url"]), "options": options}
        )
