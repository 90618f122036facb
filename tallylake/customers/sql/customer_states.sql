-- Every change once, masked, with its three tracked fields.
select distinct
    sha256('dev-only-salt' || customer_id) as customer_key,
    if(op = 'd', null, row_after.segment) as segment,
    if(op = 'd', null, row_after.country) as country,
    if(op = 'd', null, row_after.risk_tier) as risk_tier,
    lsn,
    committed_at,
    op <> 'd' as is_present
from customer_changes
