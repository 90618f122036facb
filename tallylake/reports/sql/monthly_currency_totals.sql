-- uses: silver_transactions, silver_fx_rates
with wanted as (
    select event_date as rate_date, amount_eur, unnest(['USD', 'GBP']) as quote_currency
    from silver_transactions
    where event_date is not null
),
rated as (
    select *, try_cast(round(cast(amount_eur as decimal(20, 2)) * rate, 2) as decimal(18, 2)) as converted
    from wanted
    left join silver_fx_rates using (rate_date, quote_currency)
)
select
    left(cast(rate_date as varchar), 7) as month,
    quote_currency,
    count(*) as txn_count,
    cast(coalesce(sum(converted), 0) as decimal(28, 2)) as converted_value,
    count(rate) filter (is_filled) as filled_rate_count,
    count(*) - count(rate) as no_rate_count,
    cast(coalesce(sum(amount_eur) filter (rate is null), 0) as decimal(28, 2)) as no_rate_eur
from rated
group by all
