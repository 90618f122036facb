-- uses: fact_transactions
with totals as (
    select
        event_date,
        txn_type,
        count(*) as txn_count,
        cast(sum(amount_eur) as decimal(28, 2)) as txn_value_eur,
        cast(sum(amount_usd) as decimal(28, 2)) as txn_value_usd,
        count(*) filter (is_fraud) as fraud_count,
        cast(sum(if(is_fraud, coalesce(amount_eur, 0), 0)) as decimal(28, 2)) as fraud_value_eur,
        cast(fraud_value_eur * 100 as hugeint) as part,
        cast(txn_value_eur * 100 as hugeint) as whole
    from fact_transactions
    group by event_date, txn_type
)
select
    * exclude (part, whole),
    (2000000 * fraud_count + txn_count) // (2 * txn_count) / 1e4 as fraud_rate_count_pct,
    sign(part) * sign(whole) * ((2000000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)) / 1e4
        as fraud_rate_value_pct
from totals
