"""Helpers for building small input datasets and comparing results. All names and locations are fictional."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from lanewise import schema
from lanewise.operators.sizes import SMALL_TABLE_SETTING
from lanewise.schema import Table

InputRow = tuple[Table, dict]

# Force small tables through the large-table code paths: sampling, salting and shuffle joins for lookups.
NO_BROADCAST_CONF = {
    SMALL_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

day = date.fromisoformat
at = datetime.fromisoformat

_PARSERS = {schema.DATE: day, schema.TIMESTAMP: at, schema.KILOMETRES: Decimal}


def _make_row_builder(table: Table, **defaults):
    """Return a row builder that takes values by column position or by name. Dates may be ISO strings."""

    def build_row(*args, **kwargs) -> InputRow:
        assert set(kwargs) <= set(table.columns)
        column_values = defaults | dict(zip(table.columns, args, strict=False)) | kwargs
        row = {}
        for column in table.schema:
            value = column_values.get(column.name)
            row[column.name] = (
                _PARSERS.get(column.dataType, str)(value)
                if isinstance(value, str)
                else value
            )
        return table, row

    return build_row


_DROP_DEFAULTS = {"run_date": "2025-01-06"}
_LANE_DEFAULTS = {
    "origin_country": "Norland",
    "origin_city": "Aport",
    "dest_country": "Norland",
    "dest_city": "Bville",
}

order = _make_row_builder(
    schema.ORDERS,
    customer_code="C1",
    service_level_code="STANDARD",
    order_created_at="2025-01-06 08:00",
    order_status="CREATED",
    **_DROP_DEFAULTS,
)
line = _make_row_builder(
    schema.ORDER_LINES,
    line_number=1,
    sku="P1",
    ordered_qty=10,
    line_status="OPEN",
    order_line_created_at="2025-01-06 08:00",
    **_DROP_DEFAULTS,
)
promise = _make_row_builder(
    schema.PROMISES,
    line_number=1,
    promised_ship_date="2025-01-06",
    promised_delivery_date="2025-01-08",
    promise_updated_at="2025-01-06 08:00",
    **_DROP_DEFAULTS,
)
shipment = _make_row_builder(
    schema.SHIPMENTS,
    carrier_code="ACME",
    warehouse_code="W1",
    shipment_created_at="2025-01-06 09:00",
    actual_ship_at="2025-01-06 10:00",
    **_LANE_DEFAULTS,
    **_DROP_DEFAULTS,
)
leg = _make_row_builder(
    schema.SHIPMENT_LINES, line_number=1, shipped_qty=10, **_DROP_DEFAULTS
)
_event = _make_row_builder(schema.EVENTS, event_city="Bville", event_country="Norland")
customer = _make_row_builder(schema.DIM_CUSTOMER)
product = _make_row_builder(schema.DIM_PRODUCT)
warehouse = _make_row_builder(schema.DIM_WAREHOUSE)
carrier = _make_row_builder(schema.DIM_CARRIER)
service_level = _make_row_builder(schema.DIM_SERVICE_LEVEL)
lane = _make_row_builder(schema.DIM_LANE, **_LANE_DEFAULTS)


def event(
    shipment_id: int, event_type: str, event_time: str | datetime, **overrides
) -> InputRow:
    """Build an event row, defaulting ``ingested_at`` to the event time and ``run_date`` to the event date."""
    defaults = {"ingested_at": event_time, "run_date": str(event_time)[:10]}
    return _event(shipment_id, event_type, event_time, **(defaults | overrides))


DEFAULT_DIMENSION_ROWS = [
    customer(5, "C1", "First Shop", "Consumer", "Norland", "Coast"),
    customer(9, "C2", "Second Shop", "Wholesale"),
    product(3, "P1", "Pallet wrap", "Packaging", "roll"),
    product(4, "P2", "Loose part"),
    warehouse(1, "W1", "Main depot", "Norland", "Coast", "Aport"),
    warehouse(2, "W2", "Main depot", "Sudland", None, "Aport"),
    warehouse(6, "W3", "Mobile depot", "Norland"),
    carrier(2, "ACME", "Acme Freight", "Freight"),
    carrier(7, "ACME2", "Acme Freight"),
    service_level(1, "STANDARD", "Standard", 3),
    service_level(2, "EXPRESS", "Express", 1),
    lane(11, distance_km="120.50"),
]


def write_table_file(path: Path, table: Table, rows: Iterable[InputRow]) -> None:
    fields = [(column.name, to_arrow_type(column.dataType)) for column in table.schema]
    pq.write_table(
        pa.Table.from_pylist(
            [row for row_table, row in rows if row_table is table], pa.schema(fields)
        ),
        path,
    )


def write_input_tables(input_dir: Path, rows: Iterable[InputRow]) -> str:
    """Write all twelve input tables. Dimensions absent from ``rows`` fall back to ``DEFAULT_DIMENSION_ROWS``."""
    rows = list(rows)
    provided_tables = {table for table, _ in rows}
    for table in (*schema.FEEDS, *schema.DIMENSIONS):
        write_table_file(
            input_dir / f"{table}.parquet",
            table,
            rows if table in provided_tables else DEFAULT_DIMENSION_ROWS,
        )
    return str(input_dir)


def corrupt_files(directories: Iterable[str]) -> None:
    """Deliberately corrupt the Parquet files a test wrote to these directories, so any job that reads them fails."""
    for directory in directories:
        for file in Path(directory).glob("*.parquet"):
            file.write_bytes(b"spoiled")


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(map(tuple, rows))


def create_duckdb_connection(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in (*schema.FEEDS, *schema.DIMENSIONS):
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table.name)
    return connection


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
