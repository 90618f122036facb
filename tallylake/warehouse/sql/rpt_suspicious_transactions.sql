-- uses: fact_transactions, customer_map
select
    event_date + 1 as review_date,
    event_ts, txn_id, txn_type, amount_eur, amount_usd, rule_outcome,
    (select customer_id from customer_map where customer_key = sender_key) as sender_customer_id,
    coalesce((select customer_id from customer_map where customer_key = receiver_key), receiver_key) as receiver_id,
    receiver_type,
    row_number() over same_day as review_rank
from fact_transactions
where rule_outcome <> 'clean'
window same_day as (partition by event_date order by amount_eur desc nulls last, txn_id)
