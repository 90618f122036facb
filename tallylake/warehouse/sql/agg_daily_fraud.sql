-- uses: fact_transactions
select
    event_date,
    count(*) as txn_count,
    count(*) filter (is_fraud) as fraud_count,
    count(*) filter (is_flagged) as flagged_count,
    (2000000 * fraud_count + txn_count) // (2 * txn_count) / 1e4 as fraud_rate_count_pct,
    cast(sum(if(is_fraud, eur, 0)) as decimal(28, 2)) as fraud_value_attempted_eur,
    cast(sum(if(is_fraud and not is_flagged, eur, 0)) as decimal(28, 2)) as fraud_value_lost_eur,
    cast(sum(if(is_fraud and not is_flagged, usd, 0)) as decimal(28, 2)) as fraud_value_lost_usd
from (select *, coalesce(amount_eur, 0) as eur, coalesce(amount_usd, 0) as usd from fact_transactions)
group by event_date
