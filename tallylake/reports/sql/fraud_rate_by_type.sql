-- uses: silver_transactions, dim_txn_type
with at_risk as (
    select * from silver_transactions
    where event_date is not null and txn_type in (select txn_type from dim_txn_type where can_be_fraud)
)
select txn_type, 'By count' as measure, 100 * count(*) filter (is_fraud) / count(*) as fraud_rate_pct
from at_risk
group by txn_type
union all
select txn_type, 'By value', 100 * coalesce(sum(amount_eur) filter (is_fraud), 0) / nullif(sum(amount_eur), 0)
from at_risk
group by txn_type
