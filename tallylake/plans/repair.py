"""Recompute stored USD amounts after an exchange rate arrives late or is corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.ingest.rates import BRONZE_RATES
from tallylake.plans.refresh import Days, revising
from tallylake.settings import Settings
from tallylake.sources.lake import Lake, Table
from tallylake.sources.scratch import stage
from tallylake.streaming.cards import CLEAN_PAYMENTS
from tallylake.streaming.transactions import LIVE_FACT
from tallylake.warehouse import gold, silver
from tallylake.warehouse.tables import FACT, FX_RATES


def repair_conversions(lake: Lake, settings: Settings) -> dict[str, Days]:
    """Update the daily rates, all tables with USD amounts and the reports to match the ingested rates.

    Stale partitions are detected from the stored rows, so the next run completes an interrupted repair
    and nothing is written if all are up to date. Returns the rewritten days for each table.
    Pause the streams that write to these tables while this runs.
    """
    lake = lake.pinned()
    fx_rates_df = stage(silver.fx_rates(lake[BRONZE_RATES].read(), settings), "rates")
    stored_df = lake[FX_RATES].read()
    if (
        not fx_rates_df.subtract(stored_df)
        .union(stored_df.subtract(fx_rates_df))
        .isEmpty()
    ):
        lake[FX_RATES].replace(fx_rates_df)
    stale_days = {
        spec: _find_stale_days(lake[spec], fx_rates_df)
        for spec in (FACT, CLEAN_PAYMENTS, LIVE_FACT)
    }
    with revising(stale_days[FACT], lake):
        for spec, days in stale_days.items():
            if days:
                lake[spec].swap_in(
                    _recompute_usd(lake[spec].read_partitions(days), fx_rates_df)
                )
    return {spec.name: days for spec, days in stale_days.items()}


def _recompute_usd(df: DataFrame, fx_rates_df: DataFrame) -> DataFrame:
    return gold.with_usd(df.drop("eur_usd_rate"), fx_rates_df)


def _find_stale_days(table: Table, fx_rates_df: DataFrame) -> Days:
    table.recover()
    usd_struct = F.struct(
        *(name for name in ("eur_usd_rate", "amount_usd") if name in table.schema.names)
    )
    recomputed_df = _recompute_usd(
        table.read().withColumn("as_stored", usd_struct), fx_rates_df
    )
    return table.partitions_of(recomputed_df.filter(usd_struct != F.col("as_stored")))
