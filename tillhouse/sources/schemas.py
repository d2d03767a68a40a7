"""Schema validation of incoming data against a stored table, ignoring column order."""

from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when incoming data doesn't match the target table's schema."""


def column_signatures(schema: StructType) -> set[str]:
    return {f"{column.name} {column.dataType.simpleString()}" for column in schema}


def require_same_columns(
    table_name: str, expected_schema: StructType, actual_schema: StructType
) -> None:
    expected = column_signatures(expected_schema)
    actual = column_signatures(actual_schema)
    if expected != actual:
        raise SchemaMismatchError(
            f"columns differ from those of {table_name}: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
