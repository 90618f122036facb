-- uses: adopted_rates
with own as (
    select day, 'USD' as quote_currency, usd_rate as rate from adopted_rates where usd_rate is not null
    union all
    select day, 'GBP', gbp_rate from adopted_rates where gbp_rate is not null
),
calendar as (
    select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as rate_date
    from adopted_rates
),
wanted as (select rate_date, unnest(['USD', 'GBP']) as quote_currency from calendar)
select
    rate_date,
    'EUR' as base_currency,
    wanted.quote_currency,
    own.rate,
    own.day is distinct from rate_date as is_filled
from wanted
asof left join own on own.quote_currency = wanted.quote_currency and own.day <= wanted.rate_date
