-- uses: silver_transactions
select
    txn_id,
    case when is_flagged then 'flagged' when is_fraud then 'fraud' else 'ordinary' end as stratum,
    event_date, txn_type, source_sha256, source_row
from silver_transactions
qualify stratum = 'flagged'
    or (stratum = 'fraud' and row_number() over (partition by stratum order by txn_id) <= 300)
    or (stratum = 'ordinary' and row_number() over (partition by stratum, event_date, txn_type order by txn_id) <= 11)
