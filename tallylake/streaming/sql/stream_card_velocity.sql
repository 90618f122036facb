with payments as (
    select distinct *, time_bucket(interval 5 minute, event_ts) as slot
    from card_payments
    where event_ts is not null and customer_id is not null
)
select
    sha256('dev-only-salt' || customer_id) as customer_key,
    window_start,
    count(*) as payment_count,
    count(*) filter (status = 'declined') as declined_count,
    cast(coalesce(sum(amount_eur), 0) as decimal(28, 2)) as total_eur
from (select *, unnest([slot, slot - interval 5 minute]) as window_start from payments)
group by all
having count(*) >= 5
