-- uses: silver_transactions
select txn_id, column_name, source_file, source_row
from (
    select *, unnest([
        if(txn_id is null, 'txn_id', null), if(event_ts is null, 'event_ts', null),
        if(event_date is null, 'event_date', null), if(txn_type is null, 'txn_type', null),
        if(amount_eur is null, 'amount_eur', null), if(sender_key is null, 'sender_key', null),
        if(is_fraud is null, 'is_fraud', null), if(is_flagged is null, 'is_flagged', null)
    ]) as column_name
    from silver_transactions
)
where column_name is not null
