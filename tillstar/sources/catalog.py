"""Expose a table through the Spark catalog without copying data.

Live directories are registered as partitions of an external table ``<name>_<file format>``, and
the view ``<name>`` selects their rows. New partitions are added before the view is replaced and
stale ones are dropped afterwards, so readers always see a consistent snapshot.
"""

from collections.abc import Iterable

from tillstar.sources import partition_names
from tillstar.sources.table import Table

_PARTITIONS_PER_STATEMENT = 500


def register_view(table: Table, name: str) -> None:
    """Create or update the view ``name`` over a table, syncing only the partitions that changed."""
    spark = table.spark
    column = table.partition_by
    external_table = f"{name}_{table.file_format}"
    column_defs = [
        f"{field.name} {field.dataType.simpleString()}" for field in table.schema
    ]
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {external_table}
            ({", ".join(column_defs)}, {partition_names.LONG_TEXT} string, write_id string)
            USING {table.file_format} PARTITIONED BY (write_id, {column})
            LOCATION {_quote_sql_string(f"{table.path}/data")}""")
    live = {_parse_partition(folder): folder for folder in table.live_folders()}
    registered = {
        _parse_partition(row[0])
        for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }

    def format_spec(partition: tuple[str, str | None]) -> str:
        return f"PARTITION (write_id = {_quote_sql_string(partition[0])}, {column} = {_quote_sql_string(partition[1])})"

    for batch in _batch_partitions(live.keys() - registered):
        clauses = (
            f"{format_spec(partition)} LOCATION {_quote_sql_string(f'{table.path}/{live[partition]}')}"
            for partition in batch
        )
        spark.sql(f"ALTER TABLE {external_table} ADD {' '.join(clauses)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS {_live_rows_sql(table, external_table, live)}"
    )
    for batch in _batch_partitions(registered - live.keys()):
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(map(format_spec, batch))}"
        )


def _live_rows_sql(
    table: Table, external_table: str, partitions: Iterable[tuple[str, str | None]]
) -> str:
    """Build the query that selects rows from live partitions.

    It filters only on partition columns, so readers' filters still benefit from partition pruning.
    """
    column = table.partition_by
    partition_keys = sorted(
        "/".join(filter(None, partition)) for partition in partitions
    ) or [""]
    is_live = f"concat_ws('/', write_id, string({column})) IN ({', '.join(map(_quote_sql_string, partition_keys))})"

    def build_select(value_expr: str, condition: str) -> str:
        select_exprs = (
            f"{value_expr} AS {name}" if name == column else name
            for name in table.schema.names
        )
        return f"SELECT {', '.join(select_exprs)} FROM {external_table} WHERE {is_live} AND {condition}"

    if not table.text_partitions:
        return build_select(column, "true")
    is_hashed = partition_names.is_hashed_sql(column)
    unhashed_query = build_select(
        partition_names.decode_sql(column), f"NOT {is_hashed}"
    )
    return f"{unhashed_query} UNION ALL {build_select(partition_names.LONG_TEXT, is_hashed)}"


def _parse_partition(path: str) -> tuple[str, str | None]:
    return tuple(map(partition_names.name_of, path.split("/")[-2:]))


def _batch_partitions(partitions: Iterable) -> list[list]:
    items = list(partitions)
    batch_size = _PARTITIONS_PER_STATEMENT
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]


def _quote_sql_string(text: str | None) -> str:
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", r"\'").replace("${", r"$\{") + "'"
    )
