-- uses: silver_transactions, agg_daily_by_type
with days as (select event_date, max(ingested_at) as loaded_at from silver_transactions group by event_date)
select
    report.event_date, txn_type, txn_count, txn_value_eur, txn_value_usd, fraud_count,
    case
        when loaded_at < timestamptz '2025-01-15 00:00:00+00' then 1
        when loaded_at < timestamptz '2025-01-29 00:00:00+00' then 2
        else 3
    end as refreshed_by
from agg_daily_by_type as report
join days on days.event_date is not distinct from report.event_date
