-- uses: silver_transactions
select checked_column, bad_value, count(*) as row_count
from (
    select 'silver_transactions.txn_id', txn_id from silver_transactions
    union all select 'load_manifests.source_file', source_file from load_manifests
    union all select 'card_payments.payment_id', cast(payment_id as varchar) from card_payments
    union all select 'settlement_lines.payment_id', cast(payment_id as varchar) from settlement_lines
) as checked (checked_column, bad_value)
where bad_value is not null
group by all
having count(*) > 1
