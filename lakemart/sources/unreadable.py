"""Find raw values that staging would silently cast to null."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.values import to_int, to_money, to_number, to_time
from lakemart.sources.registry import INT, MONEY, NUMBER, SOURCES, TIME
from lakemart.storage.tables import TableStore

PARSERS = {TIME: to_time, NUMBER: to_number, MONEY: to_money, INT: to_int}
TYPED_SOURCES = [
    name
    for name, source in SOURCES.items()
    if PARSERS.keys() & set(source.kinds.values())
]
QUARANTINE_TABLE = "unreadable_rows"


def find_unparseable_values(df: DataFrame, source: str) -> DataFrame:
    """Return one row per non-blank value that fails to parse, with the full source row as a map."""
    parse_errors = [
        F.when(
            PARSERS[column_type](name).isNull() & (F.trim(name) != ""),
            F.expr(
                f"named_struct('column_name', '{name}', 'raw_value', {name}, 'expected_kind', '{column_type}')"
            ),
        )
        for name, column_type in SOURCES[source].kinds.items()
        if column_type in PARSERS
    ]
    map_entries = ", ".join(f"'{name}', {name}" for name in SOURCES[source].columns)
    return df.select(
        F.lit(f"src_{source}").alias("table_name"),
        F.inline(F.array(*parse_errors)),
        F.expr(f"map({map_entries})").alias("source_row"),
    ).filter(F.col("column_name").isNotNull())


def quarantine_unparseable_rows(
    store: TableStore, read_source: Callable[[str], DataFrame]
) -> DataFrame:
    """Copy unparseable rows from all sources to the quarantine table and return a count per invalid value."""
    invalid_df = reduce(
        DataFrame.unionByName,
        [find_unparseable_values(read_source(name), name) for name in TYPED_SOURCES],
    )
    return (
        store.replace(QUARANTINE_TABLE, invalid_df)
        .groupBy("table_name", "column_name", "raw_value", "expected_kind")
        .agg(F.count("*").alias("occurrences"))
    )
