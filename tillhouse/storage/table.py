"""Table definitions and schema validation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """The schema of a DataFrame or data file does not match the table definition."""


class MissingSnapshot(LookupError):
    """A required daily snapshot has not been loaded or written yet."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: column names and types in DDL syntax, including partition columns.
        key: unique key columns. Upserts match on them, and every write verifies that the written
            rows have no duplicate keys. Both comparisons are null-safe.
        required: non-nullable columns, verified on every write.
        internal: columns stored for downstream jobs but excluded from published results.
        sorted_by: sort order within each file, which enables data skipping when filtering on these columns.
        file_format: overrides the warehouse's default file format.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    internal: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ("ds",)
    sorted_by: tuple[str, ...] = ()
    file_format: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in declared order."""
        return _column_types(StructType.fromDDL(self.columns))

    @property
    def data_columns(self) -> list[str]:
        """Names of the non-partition columns."""
        return [name for name in self.types if name not in self.partitioned_by]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in declared order and cast them to their declared types."""
        input_columns = set(df.columns)
        if missing := [name for name in self.types if name not in input_columns]:
            raise SchemaMismatch(f"rows for {self.name} lack {', '.join(missing)}")
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) `{name}`"
                for name, data_type in self.types.items()
            )
        )

    def check(self, schema: StructType) -> None:
        """Raise ``SchemaMismatch`` unless ``schema`` has exactly the declared columns and types, in any order."""
        actual_types = _column_types(schema)
        mismatches = [
            f"{name} should be {self.types.get(name, 'absent')} but is {actual_types.get(name, 'absent')}"
            for name in self.types | actual_types
            if self.types.get(name) != actual_types.get(name)
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
