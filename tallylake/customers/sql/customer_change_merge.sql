-- uses: customer_states
with latest as (
    select
        *,
        committed_at >= timestamptz '2025-01-15 00:00:00+00' as is_new,
        (arg_max(is_present, (committed_at, lsn)) filter (not is_new) over (partition by customer_key)) is true
            as was_present
    from customer_states
    qualify row_number() over (partition by customer_key order by committed_at desc, lsn desc) = 1
)
select
    customer_key,
    case
        when not was_present then 'inserted'
        when not is_present then 'deleted'
        when is_new then 'updated'
        else 'kept'
    end as outcome,
    segment, country, risk_tier,
    lsn as last_lsn
from latest
where was_present or is_present
