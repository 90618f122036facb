-- uses: typed_source
select
    sha256(source_sha256 || ':' || source_row) as txn_id,
    timestamp '2025-01-01' + interval 1 hour * (typed.step - 1) as event_ts,
    cast(event_ts as date) as event_date,
    raw.txn_type,
    typed.amount as amount_eur,
    sha256('dev-only-salt' || raw.nameorig) as sender_key,
    if(starts_with(raw.namedest, 'M'), raw.namedest, sha256('dev-only-salt' || raw.namedest)) as receiver_key,
    if(starts_with(raw.namedest, 'M'), 'merchant', 'customer') as receiver_type,
    typed.oldbalanceorg as sender_balance_before,
    typed.newbalanceorig as sender_balance_after,
    typed.oldbalancedest as receiver_balance_before,
    typed.newbalancedest as receiver_balance_after,
    raw.isfraud = '1' as is_fraud,
    raw.isflaggedfraud = '1' as is_flagged,
    cast(sender_balance_after as decimal(20, 2)) - sender_balance_before
        <> if(raw.txn_type = 'CASH_IN', amount_eur, -amount_eur) as balance_mismatch,
    source_file,
    source_sha256,
    source_row,
    ingested_at
from raw_transactions as raw
join typed_source as typed using (source_sha256, source_row)
