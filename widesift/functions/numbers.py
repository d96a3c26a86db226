"""Column expressions for parsing numeric values.

Three terms are used throughout the library:

* a value is *present* unless it is null or a floating-point NaN;
* it *parses* if it is numeric or a numeric string, including infinities;
* it is a *number* if it parses to a finite value.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    size,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType

from widesift.functions.columns import (
    FLOATING_TYPES,
    TEXT_TYPES,
    column,
    column_types,
    quote,
)

# Matches numeric strings. A plain cast is too lenient: it accepts "1d", "0x1p3" and "NaN".
NUMBER_PATTERN = (
    r"(?i)\A[ \t\n\r\f]*+[+-]?"
    r"(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?)"
    r"[ \t\n\r\f]*+\z"
)


def parse_text(text: Column) -> Column:
    """Parse a string to the nearest double, or null if it is not numeric."""
    # Fast path: most values in a wide table are binary flags or zero counts, so skip the regex.
    return (
        when(text.isin("0.0", "0", "0.00"), 0.0)
        .when(text.isin("1.0", "1"), 1.0)
        .when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    )


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN; null stays null."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace infinities and NaN with null."""
    return when(is_finite(value), value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def cast_to_double_sql(name: str, data_type: DataType) -> str:
    """Build SQL to cast a non-string column to double; NaN, dates and nested values become null."""
    if isinstance(data_type, FLOATING_TYPES):
        return f"nanvl(CAST({quote(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"
    if isinstance(data_type, (NumericType, BooleanType)):
        return f"CAST({quote(name)} AS DOUBLE)"
    return "CAST(NULL AS DOUBLE)"


def parsed(df: DataFrame, name: str) -> Column:
    """Parse a column of any type to double."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, TEXT_TYPES):
        return parse_text(column(name))
    return F.expr(cast_to_double_sql(name, data_type))


def parse_columns_to_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Parse multiple columns into one ``array<double>``, in the order given.

    Adjacent string columns share one ``transform``, so the parsing expression appears only a few
    times in the plan. Repeating it per column would generate too much code to compile well.
    """
    types = column_types(df)
    arrays = []
    for is_text, group in groupby(
        names, key=lambda name: isinstance(types[name], TEXT_TYPES)
    ):
        if is_text:
            arrays.append(transform(array_from_sql(map(quote, group)), parse_text))
        else:
            arrays.append(
                array_from_sql(cast_to_double_sql(name, types[name]) for name in group)
            )
    return concat(*arrays) if arrays else double_array([])


def count_missing(df: DataFrame, names: Sequence[str]) -> Column:
    """Count the null or NaN values per row across the given columns."""
    types = column_types(df)
    value_exprs = (
        (
            cast_to_double_sql(name, types[name])
            if isinstance(types[name], FLOATING_TYPES)
            else quote(name)
        )
        for name in names
    )
    missing_mask = array_from_sql(f"{expr} IS NULL" for expr in value_exprs).cast(
        "array<boolean>"
    )
    return size(array_remove(missing_mask, False))


def binary_label(
    df: DataFrame, target: str, labels: Sequence[float] = (0, 1)
) -> Column:
    """Parse the target and encode the smaller label as 0, the larger as 1 and the rest as null."""
    value = parsed(df, target)
    return when(value == float(min(labels)), 0).when(value == float(max(labels)), 1)


def array_from_sql(expressions: Iterable[str]) -> Column:
    """Build an array from any number of SQL expressions in a single JVM call."""
    return F.expr(f"array({', '.join(expressions)})")


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal from finite doubles without losing precision."""
    return array_from_sql(f"{float(value)!r}D" for value in values).cast(
        "array<double>"
    )
