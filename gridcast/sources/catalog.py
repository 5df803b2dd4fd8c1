"""Catalog of a fleet's table locations."""

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas
from gridcast.sources.tables import FileTable, ShallowCopy, Table


class Catalog:
    """Resolves input tables by name.

    Tables default to ``<folder>/<name>.parquet``. Pass a path or ``Table`` by keyword to override::

        Catalog(spark, "hdfs:///fleet", forecasts=SqlTable(spark, database, "forecasts", FORECASTS))
    """

    def __init__(self, spark: SparkSession, folder: str, **locations: Table | str):
        unknown_tables = sorted(locations.keys() - schemas.INPUTS.keys())
        if unknown_tables:
            raise ValueError(
                f"unknown tables {unknown_tables}; expected some of {list(schemas.INPUTS)}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._locations = locations

    def table(self, name: str) -> Table:
        location = self._locations.get(name, f"{self.folder}/{name}.parquet")
        if isinstance(location, Table):
            return location
        return FileTable(self.spark, location, schemas.INPUTS[name])

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stream(self, name: str) -> DataFrame:
        return self.table(name).stream()

    def with_tables(self, **locations: Table | str) -> "Catalog":
        """Return a catalog with the given table locations overridden."""
        return Catalog(self.spark, self.folder, **(self._locations | locations))

    def with_copies(self, folder: str, *names: str) -> "Catalog":
        """Return a catalog that redirects appends to the named tables to copies in ``folder``."""
        copies = {
            name: ShallowCopy(
                self.table(name), f"{folder}/{name}", schemas.INPUTS[name]
            )
            for name in names
        }
        return self.with_tables(**copies)
