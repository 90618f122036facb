-- uses: silver_transactions, silver_fx_rates, customer_map, dim_date, dim_txn_type, fact_transactions
-- uses: agg_daily_by_type, agg_daily_fraud, agg_rule_performance, rpt_suspicious_transactions
select table_name, row_count, cast(total_eur as decimal(28, 2)) as total_eur
from (
    select 'silver.transactions', count(*), sum(amount_eur) from silver_transactions
    union all select 'silver.fx_rates', count(*), null from silver_fx_rates
    union all select 'pii.customer_map', count(*), null from customer_map
    union all select 'reference.txn_types', count(*), null from txn_types
    union all select 'gold.dim_date', count(*), null from dim_date
    union all select 'gold.dim_txn_type', count(*), null from dim_txn_type
    union all select 'gold.fact_transactions', count(*), sum(amount_eur) from fact_transactions
    union all select 'gold.agg_daily_by_type', count(*), sum(txn_value_eur) from agg_daily_by_type
    union all select 'gold.agg_daily_fraud', count(*), sum(fraud_value_attempted_eur) from agg_daily_fraud
    union all select 'gold.agg_rule_performance', count(*), null from agg_rule_performance
    union all select 'gold.rpt_suspicious_transactions', count(*), sum(amount_eur) from rpt_suspicious_transactions
) as stored (table_name, row_count, total_eur)
