select checked_column, bad_value, count(*) as row_count
from (
    select 'raw_transactions.txn_type', txn_type
    from raw_transactions anti join txn_types using (txn_type)
    union all
    select 'raw_transactions.source_sha256', source_sha256
    from raw_transactions anti join load_manifests using (source_sha256)
    union all
    select 'settlement_lines.payment_id', cast(payment_id as varchar)
    from settlement_lines anti join card_payments using (payment_id)
) as checked (checked_column, bad_value)
where bad_value is not null
group by all
