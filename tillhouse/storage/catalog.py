"""Helpers for registering stored data as tables and views in the Spark catalog."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from tillhouse.storage.location import Location

# A position delete identifies a superseded row by its file path, relative to the table root, and its row index.
POSITION_DELETE_SCHEMA = StructType().add("_file", StringType()).add("_row", LongType())
ROW_POSITION_EXPRS = (
    "substring_index(_metadata.file_path, '/', -3) AS _file",
    "_metadata.row_index AS _row",
)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(name: str, location: Location) -> None:
    """Create a catalog schema at `location` if it does not exist."""
    location.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_literal(location.uri)}"
    )


def register_folders(
    name: str,
    location: Location,
    schema: StructType,
    folders: Mapping[str, Collection[str]],
    hidden_columns: Sequence[str] = (),
) -> None:
    """Register `name` as a view over the given Parquet folders under `location`, excluding `hidden_columns`.

    Each folder becomes a partition of the external table `<name>_folders`, which also retains obsolete
    partitions. The view selects only the current ones, so altering it swaps them all atomically.

    Args:
        folders: Maps each data folder to its position delete folders. The view excludes the deleted rows.
    """
    spark, table = location.spark, f"{name}_folders"
    _add_partitions(table, location, schema, folders)
    projection = ", ".join(
        f"`{column}`" for column in schema.names if column not in hidden_columns
    )
    view_sql = f"SELECT {projection} FROM {table} WHERE {_folder_predicate([path for path, deletes in folders.items() if not deletes])}"
    if folders_with_deletes := [path for path, deletes in folders.items() if deletes]:
        deletes = sorted(set().union(*folders.values()))
        _add_partitions(f"{name}_superseded", location, POSITION_DELETE_SCHEMA, deletes)
        view_sql += (
            f" UNION ALL SELECT {projection} FROM (SELECT *, {', '.join(ROW_POSITION_EXPRS)} FROM {table} WHERE {_folder_predicate(folders_with_deletes)})"
            f" ANTI JOIN (SELECT * FROM {name}_superseded WHERE {_folder_predicate(deletes)}) USING ({', '.join(POSITION_DELETE_SCHEMA.names)})"
        )
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {view_sql}"
    )


def _add_partitions(
    table: str, location: Location, schema: StructType, folders: Collection[str]
) -> None:
    location.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY (folder STRING) LOCATION {_sql_literal(location.uri)}"
    )
    if folders:
        partitions = (
            f"PARTITION (folder = {_sql_literal(f)}) LOCATION {_sql_literal((location / f).uri)}"
            for f in folders
        )
        location.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}"
        )


def _folder_predicate(folders: Collection[str]) -> str:
    return (
        f"folder IN ({', '.join(map(_sql_literal, folders))})" if folders else "false"
    )


def register_json(name: str, location: Location, schema: StructType) -> None:
    """Register the JSON Lines files in `location` as table `name`, and refresh it to pick up changes."""
    definition = f"({schema.toDDL()}) USING json LOCATION {_sql_literal(location.uri)}"
    location.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    location.spark.catalog.refreshTable(name)


def save_as_table(df: DataFrame, name: str, location: Location) -> DataFrame:
    """Write `df` as a new external Parquet table and read it back by name."""
    if location.exists():
        raise FileExistsError(location.uri)
    df.write.format("parquet").options(
        path=location.uri, compression="zstd"
    ).saveAsTable(name)
    return location.spark.table(name)
