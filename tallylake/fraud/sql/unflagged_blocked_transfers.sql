-- uses: silver_transactions
select txn_id, event_ts, amount_eur, sender_balance_before, is_fraud, source_file, source_row
from silver_transactions
where txn_type = 'TRANSFER'
    and amount_eur > 200000
    and is_flagged is not true
    and sender_balance_before > 0
    and sender_balance_after = sender_balance_before
