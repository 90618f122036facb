-- uses: agg_daily_by_type
select
    event_date,
    txn_type,
    unnest(['eur_m', 'usd_m', 'count']) as measure,
    unnest([txn_value_eur / 1000000, txn_value_usd / 1000000, txn_count]) as value
from agg_daily_by_type
where event_date is not null
