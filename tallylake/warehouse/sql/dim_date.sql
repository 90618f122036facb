-- uses: silver_transactions
with calendar as (
    select cast(unnest(generate_series(min(event_date), max(event_date), interval 1 day)) as date) as date_key
    from silver_transactions
)
select
    date_key,
    cast(strftime(date_key, '%Y') as bigint) as year,
    cast(strftime(date_key, '%m') as bigint) as month,
    strftime(date_key, '%B') as month_name,
    cast(strftime(date_key, '%V') as bigint) as iso_week,
    date_key - cast(strftime(date_key, '%u') as integer) + 1 as week_start,
    date_key - week_start + 1 as day_of_week,
    strftime(date_key, '%A') as day_name,
    day_of_week > 5 as is_weekend
from calendar
