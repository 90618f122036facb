-- uses: daily_volume
pivot daily_volume
on txn_type in (
    'PAYMENT' as payment, 'TRANSFER' as transfer, 'CASH_OUT' as cash_out, 'CASH_IN' as cash_in, 'DEBIT' as debit
)
using max(value)
group by event_date, measure
