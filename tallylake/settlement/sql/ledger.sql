-- Every approved card payment once.
select distinct payment_id, cast(timezone('UTC', event_ts) as date) as event_date, amount_eur as ledger_eur
from card_payments
where status = 'approved'
