"""Table definitions: schema, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

# (stored, declared) type pairs that the Parquet reader converts losslessly.
_TYPE_WIDENINGS = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp_ntz", "timestamp"),
}


class SchemaMismatchError(ValueError):
    """Raised when a feed does not match its declared schema."""


def required(name: str, kind: DataType = StringType()) -> StructField:
    """Return a non-nullable field."""
    return StructField(name, kind, nullable=False)


def optional(name: str, kind: DataType = StringType()) -> StructField:
    """Return a nullable field."""
    return StructField(name, kind, nullable=True)


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``monthly_by`` names a date column used to partition the table by month.
    ``cluster_by`` sorts the rows within each partition, so that lookups can skip row groups.
    """

    name: str
    fields: tuple[StructField, ...]
    format: Literal["parquet", "csv"] = "parquet"
    monthly_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def without(self, *names: str) -> tuple[StructField, ...]:
        """Return all fields except the named ones, for declaring a related table."""
        return tuple(field for field in self.fields if field.name not in names)

    def only(self, *names: str) -> tuple[StructField, ...]:
        """Return the named fields, for declaring a related table."""
        return tuple(self.schema[name] for name in names)

    def check(self, actual_schema: StructType) -> None:
        """Raise :class:`SchemaMismatchError` on missing columns or incompatible types."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in actual_schema
        }
        errors = []
        for field in self.fields:
            actual = actual_types.get(field.name, "absent")
            expected = field.dataType.simpleString()
            if actual != expected and (actual, expected) not in _TYPE_WIDENINGS:
                errors.append(f"{field.name} should be {expected} but is {actual}")
        if errors:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(errors)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate and select the declared columns. A null in a required column fails the job."""
        self.check(df.schema)
        return df.select(*self.guarded_columns())

    def guarded_columns(self, condition: Column | None = None) -> list[Column | str]:
        """Return the declared columns with runtime NOT NULL checks, which file formats lack."""

        def enforce_not_null(name: str) -> Column:
            null_error = F.raise_error(f"{self.name}.{name} must not be null")
            if condition is not None:
                null_error = F.when(condition, null_error)
            return F.coalesce(name, null_error).alias(name)

        return [
            field.name if field.nullable else enforce_not_null(field.name)
            for field in self.fields
        ]
