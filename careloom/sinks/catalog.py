"""Registers stored tables in the session catalog so that dashboards can query them."""

from careloom.sinks.table import VERSION_COLUMN, Table
from careloom.storage import Location


def register_view(table: Table, database: str) -> None:
    """Create or update the view `<database>.<name>` over a partitioned table's published snapshot.

    The view selects partitions from an external table that spans all versions. Updating it is one
    atomic catalog operation, so its readers also see either the old snapshot or the new one in full.
    """
    spark = table.spark
    partition_column = table.layout.partition_by
    view, versions_table = (
        f"`{database}`.`{table.layout.name}{suffix}`" for suffix in ("", "_versions")
    )
    schema = table.read().schema
    location = Location(spark, table.path).address()
    view_exists = spark.catalog.tableExists(view)
    if not view_exists and not spark.catalog.tableExists(versions_table):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(
            f"""CREATE TABLE {versions_table} ({schema.toDDL()}, {VERSION_COLUMN} string) USING parquet
            PARTITIONED BY ({VERSION_COLUMN}, {partition_column}) LOCATION :location""",
            {"location": location},
        )
    if not spark.catalog.tableExists(versions_table) or _locations(
        table, versions_table
    ) != [location]:
        raise FileExistsError(f"The catalog has another table called {view}.")
    spark.sql(f"REPAIR TABLE {versions_table} SYNC PARTITIONS")
    version_predicates = [
        f"{VERSION_COLUMN} = '{version}' AND string({partition_column}) IN ({', '.join(map(repr, values))})"
        for version, values in table.status().by_version().items()
    ]
    spark.sql(f"""{"ALTER" if view_exists else "CREATE"} VIEW {view} AS
        SELECT {", ".join(schema.names)} FROM {versions_table}
        WHERE {" OR ".join(version_predicates) or "false"}""")


def _locations(table: Table, table_name: str) -> list[str]:
    metadata = table.spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
    paths = [row.data_type for row in metadata if row.col_name == "Location"]
    return [Location(table.spark, path).address() for path in paths]
