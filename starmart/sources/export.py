"""Access to a directory of source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.constraints import DataQualityError
from starmart.runtime import run_concurrently
from starmart.sources.files import Folder
from starmart.sources.schemas import FEEDS, RAW_TABLES, SOURCE_TABLES
from starmart.sources.tables import Table


def _table_property(name: str) -> property:
    return property(lambda sources: sources[name], doc=f"The rows of ``{name}``.")


class Sources:
    """Lazily loaded source tables in a single directory.

    A table is either plain Parquet at ``<name>.parquet`` or a stored table at ``<name>``, as written
    by CSV ingestion. DataFrames passed by table name override both.
    A feed with no data yet reads as empty; a missing raw table is an error.
    """

    customers = _table_property("raw_customers")
    sellers = _table_property("raw_sellers")
    products = _table_property("raw_products")
    translations = _table_property("raw_category_translation")
    geolocation = _table_property("raw_geolocation")
    orders = _table_property("raw_orders")
    items = _table_property("raw_order_items")
    payments = _table_property("raw_order_payments")
    reviews = _table_property("raw_order_reviews")
    customer_updates = _table_property("customer_updates")
    order_updates = _table_property("order_updates")
    landing_records = _table_property("landing_records")

    def __init__(self, spark: SparkSession, path: str, **overrides: DataFrame) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.given = overrides
        self._tables = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name, SOURCE_TABLES[name].ddl)
        return self._tables[name]

    def _open(self, name: str, schema: str | None) -> DataFrame:
        if self.folder.has(f"{name}.parquet"):
            return self.spark.read.load(
                f"{self.folder.path}/{name}.parquet", "parquet", schema
            )
        return Table(
            self.spark, f"{self.folder.path}/{name}", schema if name in FEEDS else None
        ).read()

    def paths(self, name: str) -> list[str]:
        """Return the file or directory paths that hold the table's current data."""
        if self.folder.has(f"{name}.parquet"):
            return [f"{self.folder.path}/{name}.parquet"]
        version = Table(self.spark, f"{self.folder.path}/{name}").version()
        if not version.number and name not in FEEDS:
            raise FileNotFoundError(f"{self.folder.path} has no table {name}.")
        return [f"{self.folder.path}/{name}/{data_dir}" for data_dir in version.folders]

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a new instance for the same directory with some tables overridden, e.g. by one batch of orders."""
        return Sources(self.spark, self.folder.path, **{**self.given, **overrides})

    def check_schemas(self) -> None:
        """Raise ``DataQualityError`` unless the files of all nine raw tables have their declared columns and types.

        Reading with an explicit schema alone would silently return nulls for a renamed column.
        """
        raw_dfs = run_concurrently(
            self.spark, *(partial(self._open, name, None) for name in RAW_TABLES)
        )
        errors = []
        for (name, expected), df in zip(RAW_TABLES.items(), raw_dfs):
            actual_types = dict(df.dtypes)
            errors += [
                f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in expected.columns.items()
                if actual_types.get(column) != expected_type
            ]
        if errors:
            raise DataQualityError("; ".join(errors))
