"""Day-ahead forecasts of hourly power output for a fleet of plants, on Apache Spark."""

import logging

from gridcast.clock import RunClock
from gridcast.sources.catalog import Catalog

__all__ = ["Catalog", "RunClock"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
