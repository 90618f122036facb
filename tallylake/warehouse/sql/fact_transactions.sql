-- uses: silver_transactions, silver_fx_rates
select
    txn_id, event_ts, event_date, txn_type, amount_eur,
    rate as eur_usd_rate,
    try_cast(round(cast(amount_eur as decimal(20, 2)) * rate, 2) as decimal(18, 2)) as amount_usd,
    is_fraud, is_flagged,
    if(is_fraud, if(is_flagged, 'caught', 'missed'), if(is_flagged, 'false_alarm', 'clean')) as rule_outcome,
    balance_mismatch, sender_key, receiver_key, receiver_type
from silver_transactions
left join silver_fx_rates on rate_date = event_date and quote_currency = 'USD'
