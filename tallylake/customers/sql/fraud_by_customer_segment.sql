-- uses: silver_transactions, dim_customer_history
select
    customer_key is not null as is_known,
    segment,
    risk_tier,
    count(*) as txn_count,
    count(*) filter (is_fraud) as fraud_count,
    cast(coalesce(sum(amount_eur), 0) as decimal(28, 2)) as txn_value_eur,
    cast(coalesce(sum(amount_eur) filter (is_fraud), 0) as decimal(28, 2)) as fraud_value_eur
from (select *, timezone('UTC', event_ts) as happened_at from silver_transactions)
left join dim_customer_history
    on customer_key = sender_key and valid_from <= happened_at and happened_at < coalesce(valid_to, 'infinity')
group by all
