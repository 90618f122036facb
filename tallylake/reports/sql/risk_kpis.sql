-- uses: headline_ranges, silver_transactions
select
    date_range,
    count(*) filter (is_fraud and is_flagged) as caught,
    count(*) filter (is_fraud and is_flagged is not true) as missed,
    count(*) filter (is_flagged and is_fraud is not true) as false_alarms,
    caught + missed as fraud_total,
    cast(coalesce(sum(amount_eur) filter (is_fraud and is_flagged is not true), 0) as decimal(28, 2)) as lost_eur,
    100 * caught / nullif(fraud_total, 0) as catch_rate_pct,
    100 * caught / nullif(caught + false_alarms, 0) as precision_pct
from headline_ranges
left join silver_transactions on event_date between first_day and last_day
group by date_range
