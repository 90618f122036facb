-- uses: silver_transactions, final_verdicts
select
    txn_id,
    event_date,
    restated as is_fraud,
    labeled_at,
    restated is distinct from is_fraud as is_changed,
    if(restated, if(is_flagged, 'caught', 'missed'), if(is_flagged, 'false_alarm', 'clean')) as rule_outcome
from (
    select *, coalesce(verdict, is_fraud) as restated
    from silver_transactions
    left join final_verdicts using (source_sha256, source_row)
)
