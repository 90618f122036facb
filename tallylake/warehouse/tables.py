"""Warehouse table definitions: the typed silver tables, the restricted lookup and the gold star schema."""

from functools import partial

from tallylake.sources.inputs import SCHEMAS
from tallylake.sources.lake import TableSpec

_warehouse_table = partial(TableSpec, versioned=True)

TRANSACTIONS = _warehouse_table(
    "silver.transactions",
    """txn_id string, event_ts timestamp_ntz, event_date date, txn_type string, amount_eur decimal(18,2),
    sender_key string, receiver_key string, receiver_type string,
    sender_balance_before decimal(18,2), sender_balance_after decimal(18,2),
    receiver_balance_before decimal(18,2), receiver_balance_after decimal(18,2),
    is_fraud boolean, is_flagged boolean, balance_mismatch boolean,
    source_file string, source_sha256 string, source_row bigint, ingested_at timestamp""",
    partition_by=("event_date",),
)
FX_RATES = _warehouse_table(
    "silver.fx_rates",
    "rate_date date, base_currency string, quote_currency string, rate decimal(18,8), is_filled boolean",
)
CUSTOMER_MAP = _warehouse_table(
    "pii.customer_map", "customer_key string, customer_id string", restricted=True
)
TYPE_LIST = _warehouse_table("reference.txn_types", SCHEMAS["txn_types"])
DIM_DATE = _warehouse_table(
    "gold.dim_date",
    """date_key date, year bigint, month bigint, month_name string, iso_week bigint, week_start date,
    day_of_week bigint, day_name string, is_weekend boolean""",
)
DIM_TXN_TYPE = _warehouse_table(
    "gold.dim_txn_type",
    "txn_type string, direction string, can_be_fraud boolean, description string",
)
FACT = _warehouse_table(
    "gold.fact_transactions",
    """txn_id string, event_ts timestamp_ntz, event_date date, txn_type string, amount_eur decimal(18,2),
    eur_usd_rate decimal(18,8), amount_usd decimal(18,2), is_fraud boolean, is_flagged boolean,
    rule_outcome string, balance_mismatch boolean, sender_key string, receiver_key string,
    receiver_type string""",
    partition_by=("event_date",),
)
DAILY_BY_TYPE = _warehouse_table(
    "gold.agg_daily_by_type",
    """event_date date, txn_type string, txn_count bigint, txn_value_eur decimal(28,2),
    txn_value_usd decimal(28,2), fraud_count bigint, fraud_value_eur decimal(28,2),
    fraud_rate_count_pct double, fraud_rate_value_pct double""",
    partition_by=("event_date",),
)
DAILY_FRAUD = _warehouse_table(
    "gold.agg_daily_fraud",
    """event_date date, txn_count bigint, fraud_count bigint, flagged_count bigint,
    fraud_rate_count_pct double, fraud_value_attempted_eur decimal(28,2),
    fraud_value_lost_eur decimal(28,2), fraud_value_lost_usd decimal(28,2)""",
    partition_by=("event_date",),
)
RULE_PERFORMANCE = _warehouse_table(
    "gold.agg_rule_performance",
    """week_start date, caught bigint, missed bigint, false_alarms bigint, total_fraud bigint,
    txn_count bigint, catch_rate_pct double, precision_pct double""",
    partition_by=("week_start",),
)
SUSPICIOUS = _warehouse_table(
    "gold.rpt_suspicious_transactions",
    """review_date date, event_ts timestamp_ntz, txn_id string, txn_type string, amount_eur decimal(18,2),
    amount_usd decimal(18,2), rule_outcome string, sender_customer_id string, receiver_id string,
    receiver_type string, review_rank bigint""",
    partition_by=("review_date",),
    restricted=True,
)

REPORT_TABLES = (DAILY_BY_TYPE, DAILY_FRAUD, RULE_PERFORMANCE, SUSPICIOUS)
GOLD_TABLES = (DIM_DATE, DIM_TXN_TYPE, FACT, *REPORT_TABLES)
ALL_TABLES = (TRANSACTIONS, FX_RATES, CUSTOMER_MAP, TYPE_LIST, *GOLD_TABLES)
# These tables have one row per transaction or customer. All others are orders of magnitude smaller.
LARGE_TABLES = (TRANSACTIONS, FACT, CUSTOMER_MAP)
