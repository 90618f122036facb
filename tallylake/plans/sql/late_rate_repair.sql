-- uses: fact_transactions, stream_card_payments, silver_fx_rates, adopted_rates, ingest_rate_responses
with published as (
    select day, usd_rate from adopted_rates
    union all
    select rate_date, usd_rate from ingest_rate_responses as loaded anti join adopted_rates on day = loaded.rate_date
),
records as (
    select 'transaction' as source, txn_id as record_id, event_date, amount_eur, amount_usd from fact_transactions
    union all
    select 'card', cast(payment_id as varchar), event_date, amount_eur, amount_usd from stream_card_payments
),
final_rates as (
    select event_date, arg_max(usd_rate, day) as final_rate
    from (select distinct event_date from records) join published on day <= event_date and usd_rate is not null
    where event_date <= (select max(day) from published)
    group by event_date
)
select
    source, record_id, event_date, amount_eur,
    amount_usd as first_amount_usd,
    try_cast(round(cast(amount_eur as decimal(20, 2)) * final_rate, 2) as decimal(18, 2)) as amount_usd,
    final_rate is distinct from rate as is_reconverted
from records
left join final_rates using (event_date)
left join silver_fx_rates on rate_date = event_date and quote_currency = 'USD'
