"""Generic DataFrame helpers for aggregation, deduplication, unions and schema alignment."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lanewise.functions.measures import as_column


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: Column | str
) -> DataFrame:
    """Group ``rows`` by ``keys`` and aggregate. Each measure is a SQL string (``name="sum(x)"``) or a Column."""
    agg_exprs = [
        (
            F.expr(f"{measure} AS {name}")
            if isinstance(measure, str)
            else measure.alias(name)
        )
        for name, measure in measures.items()
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def with_columns(rows: DataFrame, /, **exprs: Column | str) -> DataFrame:
    """Add or replace columns. Each expression is a SQL string (``name="a + b"``) or a Column."""
    return rows.withColumns({name: as_column(expr) for name, expr in exprs.items()})


def over(keys: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL window clause partitioned by ``keys`` and optionally ordered by ``order_by``."""
    order_clause = f" ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(dict.fromkeys(keys))}{order_clause})"


def latest_per_key(rows: DataFrame, key: Sequence[str], by: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the highest ``by``. Tied rows must be exact duplicates.

    Uses an aggregate instead of a window, so each task reduces a key to one row before the shuffle.
    """
    return aggregate(
        rows,
        key,
        **{name: f"max_by({name}, {by})" for name in rows.columns if name not in key},
    )


def earliest_per_key(rows: DataFrame, key: Sequence[str], by: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the lowest ``by``. Tied rows must be exact duplicates.

    Used for events and dimensions, whose mostly string columns make ranking cheaper than aggregating.
    Spark pushes down the window group limit, so each task still reduces a key to one row before the shuffle.
    """
    return (
        rows.selectExpr("*", f"row_number() {over(key, by)} AS position")
        .where("position = 1")
        .drop("position")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend a string literal column for each label."""
    return rows.select(
        *(F.lit(str(value)).alias(name) for name, value in labels.items()), "*"
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, keep_others: bool = False
) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with null."""
    input_columns = rows.columns

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in input_columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    extra_columns = [
        f"`{name}`"
        for name in input_columns
        if keep_others and name not in schema.names
    ]
    return rows.selectExpr(*map(build_cast_expr, schema), *extra_columns)


def existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``rows``, without duplicates."""
    input_columns = set(rows.columns)
    return [name for name in dict.fromkeys(names) if name in input_columns]


def single_row_frame(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals. Unlike ``createDataFrame``, it needs no Python worker."""
    return spark.range(0, 1, numPartitions=1)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``. Uses ``limit(0)`` so the optimizer can eliminate joins to it."""
    return conform_to_schema(single_row_frame(spark), schema).limit(0)


def row_counts(dfs: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Return one row per DataFrame, with its name in the ``label`` column and its ``row_count``."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS {label}", "count(*) AS row_count")
        for name, df in dfs.items()
    )
