-- uses: customer_states
with effective as (
    select * from customer_states qualify lsn = max(lsn) over (partition by customer_key, committed_at)
),
turning_points as (
    select *
    from effective
    window timeline as (partition by customer_key order by committed_at)
    qualify is_present is distinct from lag(is_present) over timeline
        or segment is distinct from lag(segment) over timeline
        or country is distinct from lag(country) over timeline
        or risk_tier is distinct from lag(risk_tier) over timeline
)
select
    customer_key,
    count(*) filter (is_present) over timeline as version_no,
    segment, country, risk_tier,
    committed_at as valid_from,
    lead(committed_at) over timeline as valid_to,
    valid_to is null as is_current
from turning_points
window timeline as (partition by customer_key order by committed_at)
qualify is_present
