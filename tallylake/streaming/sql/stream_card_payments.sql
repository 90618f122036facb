-- uses: silver_fx_rates
select distinct
    payment_id,
    event_ts,
    event_date,
    sha256('dev-only-salt' || customer_id) as customer_key,
    merchant_id,
    amount_eur,
    try_cast(round(cast(amount_eur as decimal(20, 2)) * rate, 2) as decimal(18, 2)) as amount_usd,
    status,
    event_ts is not null and customer_id is not null and merchant_id is not null and amount_eur is not null
        and coalesce(status, '') in ('approved', 'declined') as is_valid
from (select *, cast(timezone('UTC', event_ts) as date) as event_date from card_payments)
left join silver_fx_rates on rate_date = event_date and quote_currency = 'USD'
