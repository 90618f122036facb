-- uses: typed_source
select
    txn_type,
    count(*) as tx_count,
    cast(sum(amount) as decimal(28, 2)) as tx_value,
    count(*) filter (isfraud = 1) as fraud_count,
    (2000000 * fraud_count + tx_count) // (2 * tx_count) / 1e4 as fraud_rate_pct
from typed_source
group by txn_type
