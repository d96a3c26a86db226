"""Column roles and data types, derived from the schema alone."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

from widesift.errors import DataError

# Inclusive range of feature numbers for each group in the offer-click table.
FEATURE_RANGES = {
    "interest_scores": (1, 12),
    "web_behavior": (13, 84),
    "marketing_engagement": (85, 150),
    "spending_patterns": (151, 198),
    "recent_activity": (199, 309),
    "offer_characteristics": (310, 366),
}

_TYPE_NAMES = {
    BooleanType: "boolean",
    IntegerType: "int",
    LongType: "bigint",
    FloatType: "float",
    DoubleType: "double",
    DecimalType: "decimal",
    StringType: "string",
    BinaryType: "binary",
    DateType: "date",
    TimestampType: "timestamp",
    TimestampNTZType: "timestamp",
    ArrayType: "array",
    MapType: "map",
    StructType: "struct",
}

TEXT_TYPES = (StringType,)
INTEGRAL_TYPES = (IntegralType,)
FLOATING_TYPES = (FloatType, DoubleType)
NATIVE_NUMERIC_TYPES = INTEGRAL_TYPES + FLOATING_TYPES
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType, UserDefinedType)


@dataclass(frozen=True)
class Roles:
    """Case-sensitive naming rules that identify the id, feature and target columns.

    The ``key`` column is optional. ``labels`` are the two numeric target values; the larger is
    the positive class.
    """

    target: str = "y"
    key: str = "id1"
    id_prefix: str = "id"
    feature_prefix: str = "f"
    feature_ranges: Mapping[str, tuple[int, int]] = field(
        default_factory=FEATURE_RANGES.copy
    )
    labels: tuple[float, float] = (0, 1)

    def __post_init__(self):
        if len(set(self.labels)) != 2:
            raise DataError(f"Two different labels are needed, not {self.labels}")

    def role_of(self, name: str) -> str:
        """Return the column's role: ``target``, ``id``, ``feature`` or ``other``."""
        if name == self.target:
            return "target"
        if name == self.key or name.startswith(self.id_prefix):
            return "id"
        return "feature" if name.startswith(self.feature_prefix) else "other"

    def keys(self, df: DataFrame) -> list[str]:
        """Return the key column in a list, or an empty list if ``df`` has none."""
        return [self.key] if self.key in df.columns else []

    def ids(self, df: DataFrame) -> list[str]:
        """List the id columns in schema order."""
        return [name for name in df.columns if self.role_of(name) == "id"]

    def features(self, df: DataFrame) -> list[str]:
        """List the feature columns in schema order."""
        return [name for name in df.columns if self.role_of(name) == "feature"]

    def feature_groups(self, df: DataFrame) -> dict[str, list[str]]:
        """Map each feature group present in ``df`` to its columns, in schema order."""
        groups = {}
        for group, (first, last) in self.feature_ranges.items():
            group_cols = {
                f"{self.feature_prefix}{number}" for number in range(first, last + 1)
            }
            if existing_cols := [name for name in df.columns if name in group_cols]:
                groups[group] = existing_cols
        return groups

    def groups(self, df: DataFrame) -> dict[str, list[str]]:
        """Return the feature groups, followed by ``ids`` and ``target`` where present."""
        groups = self.feature_groups(df)
        if id_cols := self.ids(df):
            groups["ids"] = id_cols
        if self.target in df.columns:
            groups["target"] = [self.target]
        return groups

    def require_trainable(self, df: DataFrame) -> None:
        """Raise ``DataError`` unless ``df`` has the target column and at least one feature."""
        require_columns(df, [self.target], "target column")
        if not self.features(df):
            raise DataError(
                f"The table has no feature column named {self.feature_prefix}*"
            )


DEFAULT_ROLES = Roles()


def quote(name: str) -> str:
    """Quote a column name for SQL, so that dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return col(quote(name))


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Map each top-level column to its type, in schema order."""
    return {f.name: f.dataType for f in df.schema}


def columns_of_type(df: DataFrame, data_types: tuple[type, ...]) -> list[str]:
    """List the columns whose type is one of ``data_types``, in schema order."""
    return [f.name for f in df.schema if isinstance(f.dataType, data_types)]


def type_name(data_type: DataType) -> str:
    """Return the type name without its parameters, or ``other`` for uncommon types."""
    return _TYPE_NAMES.get(type(data_type), "other")


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``DataError`` listing any columns in ``names`` that are missing from ``df``."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in names if name not in existing_cols]:
        raise DataError(f"The table lacks the {description}: {', '.join(missing_cols)}")


def require_columns_absent(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``DataError`` if adding columns with these names would overwrite existing ones."""
    existing_cols = {name.lower() for name in df.columns}
    if conflicts := [name for name in names if name.lower() in existing_cols]:
        raise DataError(
            f"Rename these columns, which the job adds itself: {', '.join(conflicts)}"
        )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing_cols = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_cols:
        name += "_"
    return name
