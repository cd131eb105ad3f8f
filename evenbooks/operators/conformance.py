"""Validate tables against their declared schemas. Values are never cast or truncated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.errors import SchemaError
from evenbooks.functions.logic import any_of
from evenbooks.functions.text import is_longer_than
from evenbooks.schemas import Declaration


def conform_schema(rows: DataFrame, table: Declaration) -> DataFrame:
    """Select columns in schema order. Raise `SchemaError` on missing columns, extra columns or type mismatches."""
    expected = {field.name: field.dataType.simpleString() for field in table.schema}
    actual = dict(rows.dtypes)
    errors = [f"{name} is missing" for name in expected if name not in actual]
    errors += [f"{name} is not declared" for name in actual if name not in expected]
    errors += [
        f"{name} is {actual[name]} instead of {dtype}"
        for name, dtype in expected.items()
        if actual.get(name, dtype) != dtype
    ]
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")
    return rows.select(*table.columns)


def overlong_values(rows: DataFrame, table: Declaration) -> DataFrame:
    """Return each distinct string that exceeds its column's declared width, untruncated and with its row count."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("column_value"),
            F.lit(width).alias("declared_width"),
            F.length(name).alias("actual_length"),
        )
        for name, width in table.widths.items()
    ]
    violations = (
        conform_schema(rows, table)
        .filter(
            any_of(is_longer_than(name, width) for name, width in table.widths.items())
        )
        .select(
            F.lit(table.name).alias("table_name"), F.inline(F.array(*column_structs))
        )
        .filter(F.col("actual_length") > F.col("declared_width"))
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))
