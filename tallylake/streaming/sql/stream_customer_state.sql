-- uses: customer_states
select customer_key, segment, country, risk_tier, lsn as last_lsn, committed_at as changed_at
from customer_states
qualify is_present and row_number() over (partition by customer_key order by committed_at desc, lsn desc) = 1
