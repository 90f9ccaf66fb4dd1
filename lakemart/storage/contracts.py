"""Data contracts for stored tables: schema, not-null and unique key constraints."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractViolation(ValueError):
    """Data failed validation. ``kind`` is the violation type and ``violations`` is the count, where applicable."""

    kind: str

    def __init__(self, message: str, violations: int | None = None):
        super().__init__(message)
        self.violations = violations


class SchemaMismatch(ContractViolation):
    kind = "schema_mismatch"


class NullViolation(ContractViolation):
    kind = "null_violation"


class KeyViolation(ContractViolation):
    kind = "key_violation"


def to_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as DDL, omitting nullability, which is lost in a Parquet round trip."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def require_columns(table: str, schema_ddl: str, df: DataFrame) -> None:
    """Raise ``SchemaMismatch`` unless the column names, types and order of ``df`` match ``schema_ddl`` exactly."""
    if schema_ddl == to_schema_ddl(df):
        return
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema_ddl)
    ]
    if expected_dtypes == df.dtypes:
        return
    expected = dict(expected_dtypes)
    actual = dict(df.dtypes)
    errors = [f"column {name} is missing" for name in expected if name not in actual]
    errors += [
        f"column {name} is not declared" for name in actual if name not in expected
    ]
    errors += [
        f"column {name} is {actual[name]}, not {data_type}"
        for name, data_type in expected_dtypes
        if actual.get(name, data_type) != data_type
    ]
    raise SchemaMismatch(
        f"{table}: {'; '.join(errors) or 'columns are not in the declared order'}"
    )


@dataclass(frozen=True)
class TableContract:
    columns: str
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def check_columns(self, table: str, df: DataFrame) -> None:
        """Validate column names and types without reading any data."""
        require_columns(table, self.columns, df)

    def check_values(self, table: str, df: DataFrame) -> None:
        """Check for nulls in required columns, then for duplicate keys, in a single pass over ``df``."""
        if not self.required and not self.key:
            return
        null_checks = {f"null_{name}": F.col(name).isNull() for name in self.required}
        null_checks["incomplete"] = reduce(
            operator.or_, null_checks.values(), F.lit(False)
        )
        key_counts_df = df.groupBy(*self.key).agg(
            F.count("*").alias("copies"),
            *[
                F.count_if(is_null).alias(label)
                for label, is_null in null_checks.items()
            ],
        )
        [counts] = key_counts_df.agg(
            F.count_if(F.col("copies") > 1).alias("repeated"),
            *[F.sum(label).alias(label) for label in null_checks],
        ).collect()
        if counts.incomplete:
            null_columns = ", ".join(
                name for name in self.required if counts[f"null_{name}"]
            )
            raise NullViolation(
                f"{table}: {counts.incomplete} rows lack a required {null_columns}",
                counts.incomplete,
            )
        if self.key and counts.repeated:
            raise KeyViolation(
                f"{table}: {counts.repeated} values of key {', '.join(self.key)} repeat",
                counts.repeated,
            )
