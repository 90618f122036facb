"""Queries that replay a directory of input tables through the streaming jobs in several incremental runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.customers.changes import get_current_customers
from tallylake.functions.dates import utc_midnight
from tallylake.settings import DEVELOPMENT
from tallylake.sources.lake import Lake
from tallylake.streaming import customers
from tallylake.streaming.feeds import replay
from tallylake.warehouse.queries import silver_fx_rates
from tallylake.warehouse.tables import FX_RATES


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full CDC feed as a stream and return the current customer records."""
    lake = Lake.scratch(spark)
    job = partial(customers.follow_changes, lake=lake, settings=DEVELOPMENT)
    replay(spark, data_dir, {"customer_changes": F.col("committed_at")}, job)
    return get_current_customers(lake)
