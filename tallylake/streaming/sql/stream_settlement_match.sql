-- uses: ledger, typed_settlement_lines
select
    ledger.payment_id,
    settlement_file,
    line_no,
    event_date,
    ledger_eur,
    amount as settled_eur,
    cast(settlement_date - event_date as integer) as days_to_settle
from ledger
left join typed_settlement_lines as lines
    on lines.payment_id = ledger.payment_id and settlement_date between event_date and event_date + 3
where event_date is not null
