select checked_column, bad_value, count(*) as row_count
from (
    select 'raw_transactions.txn_type', txn_type from raw_transactions
    where txn_type not in ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT')
    union all
    select 'raw_transactions.isfraud', isfraud from raw_transactions where isfraud not in ('0', '1')
    union all
    select 'raw_transactions.isflaggedfraud', isflaggedfraud from raw_transactions
    where isflaggedfraud not in ('0', '1')
    union all
    select 'card_payments.status', status from card_payments where status not in ('approved', 'declined')
) as checked (checked_column, bad_value)
group by all
