-- uses: ledger, typed_settlement_lines
with payments as (
    select
        event_date,
        ledger_eur,
        ledger_eur - coalesce(sum(amount), 0) as unpaid,
        sum(amount) filter (settlement_date > event_date + 3) as paid_late,
        max(settlement_date) - event_date as days
    from ledger left join typed_settlement_lines using (payment_id)
    group by payment_id, event_date, ledger_eur
),
judged as (select *, (ledger_eur > 0 and unpaid > 0) or (ledger_eur < 0 and unpaid < 0) as is_open from payments)
select
    event_date,
    count(*) as payment_count,
    cast(coalesce(sum(ledger_eur), 0) as decimal(28, 2)) as ledger_eur,
    count(*) filter (days > 3) as late_count,
    cast(coalesce(sum(paid_late), 0) as decimal(28, 2)) as late_eur,
    count(*) filter (is_open) as open_count,
    cast(coalesce(sum(unpaid) filter (is_open), 0) as decimal(28, 2)) as open_eur,
    cast(max(days) as integer) as longest_lag_days
from judged
group by event_date
