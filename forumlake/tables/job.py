"""The ETL job abstraction used to build every table: read the inputs, transform them and load the result."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forumlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TableJob:
    """An ETL job that builds the table `name`. Call `run` for all three steps, or call each one to test or debug it.

    `transform` takes the tables named in `inputs` as keyword arguments.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]

    def read(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Read the input tables and return them keyed by name."""
        return {name: warehouse.read(name) for name in self.inputs}

    def load(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""
        return warehouse.replace(self.name, df)

    def run(self, warehouse: Warehouse) -> DataFrame:
        """Read, transform and load."""
        return self.load(warehouse, self.transform(**self.read(warehouse)))
