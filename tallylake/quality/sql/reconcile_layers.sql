-- uses: silver_transactions, fact_transactions, agg_daily_by_type, agg_daily_fraud, agg_rule_performance
with totals (layer, source, txn_count, value_eur, value_usd, fraud_count) as (
    select 'raw_transactions', 'raw_transactions', count(*), null, null, null from raw_transactions
    union all
    select 'silver_transactions', 'raw_transactions', count(*), sum(amount_eur), null, null from silver_transactions
    union all
    select 'fact_transactions', 'silver_transactions',
        count(*), sum(amount_eur), sum(amount_usd), count(*) filter (is_fraud)
    from fact_transactions
    union all
    select 'agg_daily_by_type', 'fact_transactions',
        coalesce(sum(txn_count), 0), sum(txn_value_eur), sum(txn_value_usd), coalesce(sum(fraud_count), 0)
    from agg_daily_by_type
    union all
    select 'agg_daily_fraud', 'fact_transactions',
        coalesce(sum(txn_count), 0), null, null, coalesce(sum(fraud_count), 0)
    from agg_daily_fraud
    union all
    select 'agg_rule_performance', 'fact_transactions',
        coalesce(sum(txn_count), 0), null, null, coalesce(sum(caught + missed), 0)
    from agg_rule_performance
)
select
    own.layer,
    cast(own.txn_count as bigint) as txn_count,
    cast(own.value_eur as decimal(28, 2)) as value_eur,
    cast(own.value_usd as decimal(28, 2)) as value_usd,
    cast(own.fraud_count as bigint) as fraud_count,
    own.txn_count = base.txn_count
        and own.fraud_count <> base.fraud_count is not true
        and (own.layer not in ('fact_transactions', 'agg_daily_by_type')
            or own.value_eur is not distinct from base.value_eur)
        and (own.layer <> 'agg_daily_by_type' or own.value_usd is not distinct from base.value_usd) as agrees
from totals as own
join totals as base on base.layer = own.source
