-- uses: typed_source
select
    txn_type,
    min(amount) as min_amount,
    max(amount) as max_amount,
    count(*) as row_count,
    count(*) filter (isfraud = 1) as really_fraud,
    min(oldbalanceorg) as min_old_bal,
    max(oldbalanceorg) as max_old_bal,
    count(*) filter (oldbalanceorg = newbalanceorig) as balance_unchanged
from typed_source
where isflaggedfraud = 1
group by txn_type
