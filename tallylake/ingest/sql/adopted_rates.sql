-- The stored rates that have a valid date, with their two currencies read.
select
    try_cast(regexp_extract(rate_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as day,
    base_currency,
    try(cast(rates_json ->> 'USD' as decimal(18, 8))) as usd_rate,
    try(cast(rates_json ->> 'GBP' as decimal(18, 8))) as gbp_rate,
    source_url,
    ingested_at
from raw_rates
where day is not null
