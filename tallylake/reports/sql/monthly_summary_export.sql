-- uses: fact_transactions
select
    left(cast(event_date as varchar), 7) as month,
    txn_type,
    count(*) as txn_count,
    cast(sum(amount_eur) as decimal(28, 2)) as txn_value_eur,
    cast(sum(amount_usd) as decimal(28, 2)) as txn_value_usd,
    count(*) filter (is_fraud) as fraud_count,
    cast(coalesce(sum(amount_eur) filter (is_fraud), 0) as decimal(28, 2)) as fraud_value_eur
from fact_transactions
where event_date is not null
group by all
