"""Synthetic test data builders and result comparison helpers. No ID or amount in the tests is real."""

import hashlib
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.definitions import statement
from tallylake.operators.skew import MIN_HOT_ROWS_SETTING
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import SCHEMAS, SOURCE_COLUMNS, from_records, input_path
from tallylake.warehouse import silver

# Exercise the large-data code paths on small data: lower the hot key threshold and disable automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    MIN_HOT_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}

HEADER = ",".join(SOURCE_COLUMNS)
DEFAULT_TRANSACTION = {
    "step": "1",
    "txn_type": "PAYMENT",
    "amount": "10.00",
    "nameorig": "C1",
    "oldbalanceorg": "100.00",
    "newbalanceorig": "90.00",
    "namedest": "M1",
    "oldbalancedest": "0.0",
    "newbalancedest": "0.0",
    "isfraud": "0",
    "isflaggedfraud": "0",
}


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def mask_customer_id(customer_id):
    return sha256(DEVELOPMENT.salt + customer_id)


def make_csv_line(**overrides):
    """Build a CSV line from the default transaction with the given field overrides."""
    return ",".join((DEFAULT_TRANSACTION | overrides).values())


def make_input_df(spark, table_name, records):
    return from_records(spark, records, SCHEMAS[table_name])


def make_raw_records(row_overrides):
    """Build one raw record per dict of overrides, using the default transaction for the other fields."""
    lineage = {
        "source_sha256": "f1",
        "source_file": "f1.csv",
        "ingested_at": at("2025-01-02"),
    }
    return [
        DEFAULT_TRANSACTION | lineage | {"source_row": row_number} | overrides
        for row_number, overrides in enumerate(row_overrides, 1)
    ]


def make_raw_df(spark, *row_overrides):
    return make_input_df(spark, "raw_transactions", make_raw_records(row_overrides))


def make_silver_df(spark, *row_overrides):
    return silver.transactions(make_raw_df(spark, *row_overrides), DEVELOPMENT)


def make_raw_rates_df(spark, json_by_date):
    records = [
        {"rate_date": rate_date, "rates_json": rates_json}
        for rate_date, rates_json in json_by_date.items()
    ]
    return make_input_df(spark, "raw_rates", records)


def write_parquet(path, table_name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )
    return str(path)


def write_inputs(data_dir, records_by_table):
    for table_name, records in records_by_table.items():
        write_parquet(input_path(data_dir, table_name), table_name, records)
    return str(data_dir)


def read_input(data_dir, table_name):
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def list_data_files(table):
    """Return Parquet file paths relative to the table root. Spark gives every file it writes a unique name."""
    relative_paths = (
        path.relative_to(table.path) for path in Path(table.path).rglob("*.parquet")
    )
    return {str(path) for path in relative_paths if not path.parts[0].startswith("_")}


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, sql):
    """Run a complete SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(input_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def select_from(data_dir, definition, columns="*"):
    """Select columns from one of the library's SQL definitions."""
    return run_sql(
        data_dir,
        statement(f"-- uses: {definition}\nselect {columns} from {definition}\n"),
    )


def collect_tuples(data, *columns):
    """Collect a DataFrame or Arrow table as tuples, preserving row order and converting tz-aware timestamps to UTC."""
    table = (
        data
        if isinstance(data, pa.Table)
        else (data.select(*columns) if columns else data).toArrow()
    )
    return [
        tuple(map(_to_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def values(data, column):
    return [value for (value,) in collect_tuples(data, column)]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats use a small tolerance; all other values must be equal."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual = _sort_nulls_last(actual)
    expected = _sort_nulls_last(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_nulls_last(rows):
    rows = rows if isinstance(rows, list) else collect_tuples(rows)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected
