-- uses: silver_transactions, final_verdicts
with decided as (
    select
        amount_eur,
        verdict is distinct from is_fraud as overturns,
        cast(timezone('UTC', labeled_at) as date) - event_date as days_late
    from silver_transactions
    join final_verdicts using (source_sha256, source_row)
)
select
    cast(floor(days_late / 7) as integer) as weeks_late,
    count(*) as verdicts,
    count(*) filter (overturns) as overturned,
    cast(coalesce(sum(amount_eur) filter (overturns), 0) as decimal(28, 2)) as overturned_eur,
    count(*) filter (days_late > 60) as after_day_was_final
from decided
group by weeks_late
