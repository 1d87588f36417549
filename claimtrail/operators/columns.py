"""Schema-driven column operators."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Null placeholders for consumers that do not accept nulls. Numeric columns use 0.
TEXT_PLACEHOLDER = "nan"
DATE_PLACEHOLDER = date(2000, 1, 1)

# Maximum number of map keys to expand into columns. Exceeding it raises a `SchemaError`.
MAX_EXPANDED_COLUMNS = 2_000


class SchemaError(ValueError):
    """A table is missing a required column or has conflicting column names."""


def named(name: str) -> Column:
    """Return a column by quoted name, so dots in source headers are not read as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a `SchemaError` listing any columns in `names` that are missing from `df`."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )


def select_roles(df: DataFrame, roles: Mapping[str, str], table_name: str) -> DataFrame:
    """Select each role's physical column, aliased to the role name."""
    require_columns(df, roles.values(), table_name)
    return df.select(*[named(name).alias(role) for role, name in roles.items()])


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising a `SchemaError` if that creates duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(
            f"Column names collide once case is ignored: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def collect_map_keys(df: DataFrame, map_col: Column) -> list[str]:
    """Collect the sorted distinct keys of a map column, for use with `expand_map`."""
    keys = (
        df.select(F.explode(F.map_keys(map_col)))
        .distinct()
        .limit(MAX_EXPANDED_COLUMNS + 1)
    )
    sorted_keys = sorted(key for (key,) in keys.collect())
    if len(sorted_keys) > MAX_EXPANDED_COLUMNS:
        raise SchemaError(
            f"There are more than {MAX_EXPANDED_COLUMNS} different headers."
        )
    return sorted_keys


def expand_map(df: DataFrame, map_col: str, keys: Sequence[str]) -> DataFrame:
    """Replace a map column with one column per key in `keys`, null where the key is missing.

    Each column is named after its key, with '_' appended until the name is unique ignoring case.
    The original key is stored as `header` in the column metadata.
    """
    used_names = {name.lower() for name in df.columns}
    expanded_cols = []
    for key in keys:
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        expanded_cols.append(
            F.try_element_at(map_col, F.lit(key)).alias(name, metadata={"header": key})
        )
    return df.select("*", *expanded_cols).drop(map_col)


def get_expanded_columns(df: DataFrame) -> dict[str, str]:
    """Map the name of each column created by `expand_map` to its original header."""
    return {f.name: f.metadata["header"] for f in df.schema if "header" in f.metadata}


def unpivot_expanded_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot `expand_map` columns into `keys`, `header` and `value`, dropping null values."""
    values = _map_by_header(df, named, "string")
    return df.select(*keys, F.explode(values).alias("header", "value")).dropna(
        subset="value"
    )


def profile_expanded_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count non-null values (`filled_count`) per group and `header` of the `expand_map` columns."""
    counts = _map_by_header(df, lambda name: F.count(named(name)), "bigint")
    group_counts = df.groupBy(*keys).agg(counts.alias("counts"))
    return group_counts.select(
        *keys, F.explode("counts").alias("header", "filled_count")
    )


def filled_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (`line_count`) and each non-key column's non-nulls (`<name>_count`) per group."""
    counts = [
        F.count(named(name)).alias(f"{name}_count")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(F.count("*").alias("line_count"), *counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each `column_name` with its non-null count (`filled_count`), in a single scan."""
    counts = F.array(*[F.count(named(name)) for name in df.columns])
    return df.agg(counts.alias("counts")).select(
        F.explode(F.map_from_arrays(F.lit(df.columns), "counts")).alias(
            "column_name", "filled_count"
        )
    )


def fill_placeholders(df: DataFrame) -> DataFrame:
    """Fill nulls in string, date, timestamp and numeric columns with their type's placeholder."""
    filled_cols = {
        field.name: F.coalesce(named(field.name), placeholder)
        for field in df.schema
        if (placeholder := _get_placeholder(field.dataType)) is not None
    }
    return df.withColumns(filled_cols)


def restore_nulls(df: DataFrame) -> DataFrame:
    """Convert string and date placeholders back to null. Keep zeros, as most are real values."""
    restored_cols = {
        field.name: F.nullif(named(field.name), placeholder)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
        and (placeholder := _get_placeholder(field.dataType)) is not None
    }
    return df.withColumns(restored_cols)


def _map_by_header(
    df: DataFrame, value_fn: Callable[[str], Column], value_type: str
) -> Column:
    headers = get_expanded_columns(df)
    map_col = F.map_from_arrays(
        F.lit(list(headers.values())), F.array(*map(value_fn, headers))
    )
    return map_col.cast(f"map<string,{value_type}>")


def _get_placeholder(data_type: DataType) -> Column | None:
    if isinstance(data_type, StringType):
        return F.lit(TEXT_PLACEHOLDER)
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return F.lit(DATE_PLACEHOLDER.isoformat()).cast(data_type)
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    return None
