-- uses: silver_transactions
select
    cast(time_bucket(interval 7 day, event_date) as date) as week_start,
    count(*) filter (is_fraud and is_flagged) as caught,
    count(*) filter (is_fraud and is_flagged is not true) as missed,
    count(*) filter (is_flagged and is_fraud is not true) as false_alarms,
    count(*) filter (is_fraud) as total_fraud,
    count(*) as txn_count,
    (20000 * caught + total_fraud) // nullif(2 * total_fraud, 0) / 1e2 as catch_rate_pct,
    (20001 * caught + false_alarms) // nullif(2 * (caught + false_alarms), 0) / 1e2 as precision_pct
from silver_transactions
where event_date is not null
group by week_start
