"""Writing results into tables that already exist, replacing their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str | None = None
) -> None:
    """Set up an empty Parquet table (done once, outside the job)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{where}")


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace every row of ``table`` with the rows of ``df``; never create it."""
    _insert(df, table, overwrite=True)


def append_to_table(df: DataFrame, table: str) -> None:
    """Add the rows of ``df`` to those of ``table``; never create it."""
    _insert(df, table, overwrite=False)


def _insert(df: DataFrame, table: str, overwrite: bool) -> None:
    """Write ``df`` into an existing table.

    Columns are matched by name, whatever their order in ``df``. A missing
    table, or a frame lacking one of its columns, fails before anything is
    written. An empty frame that overwrites empties the table.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist; it is never created by a write")
    columns = spark.table(table).columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows for {table} lack columns {missing}")
    df.select(*columns).write.insertInto(table, overwrite=overwrite)
