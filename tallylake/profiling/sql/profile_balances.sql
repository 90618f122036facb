-- uses: silver_transactions
select
    nullif(txn_type, '') as txn_type,
    count(*) as row_count,
    count(*) filter (balance_mismatch and txn_type in ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT')) as debit_mismatch,
    count(*) filter (balance_mismatch and txn_type = 'CASH_IN') as credit_mismatch,
    count(*) filter (sender_balance_before = 0 and sender_balance_after = 0) as both_balances_zero,
    count(*) filter (receiver_type = 'merchant') as merchant_rows,
    count(*) filter (receiver_type = 'merchant' and receiver_balance_before = 0 and receiver_balance_after = 0)
        as merchant_zero_balances
from silver_transactions
group by 1
