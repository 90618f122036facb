-- For each date, the rates of the newest usable response that was asked for it.
with answers as (
    select *, try(cast(payload as json)) as document from rate_responses where http_status = 200
),
entries as (select *, unnest(json_keys(document -> 'rates')) as date_text from answers)
select
    try_cast(regexp_extract(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as day,
    document ->> 'base' as base_currency,
    try_cast(document -> 'rates' -> date_text ->> 'USD' as decimal(18, 8)) as usd_rate,
    try_cast(document -> 'rates' -> date_text ->> 'GBP' as decimal(18, 8)) as gbp_rate,
    request_url as source_url,
    fetched_at as ingested_at
from entries
where day between start_date and end_date
qualify row_number() over (partition by day order by fetched_at desc, response_id desc) = 1
