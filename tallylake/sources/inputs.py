"""Schemas and readers for the input tables delivered by upstream systems."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps the source headers of a transaction export to lake column names.
SOURCE_COLUMNS = {
    "step": "step",
    "type": "txn_type",
    "amount": "amount",
    "nameOrig": "nameorig",
    "oldbalanceOrg": "oldbalanceorg",
    "newbalanceOrig": "newbalanceorig",
    "nameDest": "namedest",
    "oldbalanceDest": "oldbalancedest",
    "newbalanceDest": "newbalancedest",
    "isFraud": "isfraud",
    "isFlaggedFraud": "isflaggedfraud",
}
MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
# Composite key that identifies a raw row.
LINEAGE = ["source_sha256", "source_row"]
_SOURCE_FIELDS = ", ".join(f"{name} string" for name in SOURCE_COLUMNS.values())

SCHEMAS = {
    "raw_transactions": f"""
        source_sha256 string, source_row bigint, {_SOURCE_FIELDS},
        source_file string, ingested_at timestamp""",
    "load_manifests": "source_sha256 string, source_file string, ingested_at timestamp, total_rows bigint",
    "landing_files": "file_name string, env string, landed_at timestamp, csv_text string",
    "raw_rates": """
        rate_date string, base_currency string, rates_json string, source_url string,
        ingested_at timestamp""",
    "rate_responses": """
        response_id bigint, fetched_at timestamp, request_url string, start_date date, end_date date,
        http_status int, payload string""",
    "txn_types": "txn_type string, direction string, can_be_fraud string, description string",
    "run_log": """
        run_id string, job_name string, env string, step string, status string, started_at timestamp,
        finished_at timestamp, duration_s double, rows_in bigint, rows_out bigint, message string,
        error_message string""",
    "check_results": "run_id string, unique_id string, status string, failures bigint, message string",
    "label_updates": """
        label_id bigint, source_sha256 string, source_row bigint, is_fraud boolean,
        labeled_at timestamp, origin string, note string""",
    "card_payments": """
        payment_id bigint, event_ts timestamp, published_at timestamp, customer_id string,
        merchant_id string, amount_eur decimal(18,2), status string, channel string, shop_text string""",
    "settlement_lines": """
        settlement_file string, line_no bigint, settlement_date date, payment_id bigint,
        merchant_id string, amount string, fee string""",
    "customer_changes": """
        lsn bigint, op string, committed_at timestamp, customer_id string,
        row_after struct<segment string, country string, risk_tier string, email string, remarks string>""",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table declared in `SCHEMAS` from `data_dir`."""
    return read_as(spark, input_path(data_dir, table_name), table_name)


def read_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read `path` with a schema from `SCHEMAS`. Handles `.csv` with a header and `.jsonl`, defaulting to Parquet."""
    reader = spark.read.schema(SCHEMAS[table_name])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    if path.endswith(".jsonl"):
        return reader.json(path, mode="FAILFAST")
    return reader.parquet(path)


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python records without launching a Spark task. Missing fields are null."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
