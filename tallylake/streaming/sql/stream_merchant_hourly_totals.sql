select
    merchant_id,
    timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) as hour_start,
    count(*) as payment_count,
    count(*) filter (status = 'approved') as approved_count,
    count(*) filter (status = 'declined') as declined_count,
    cast(coalesce(sum(amount_eur) filter (status = 'approved'), 0) as decimal(28, 2)) as approved_eur
from (select distinct * from card_payments where event_ts is not null)
group by all
