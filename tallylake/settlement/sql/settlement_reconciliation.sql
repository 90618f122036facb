-- uses: ledger, typed_settlement_lines
with settled as (
    select payment_id, count(*) as lines, cast(sum(amount) as decimal(28, 2)) as settled_eur
    from typed_settlement_lines
    group by payment_id
)
select
    payment_id,
    ledger_eur,
    coalesce(lines, 0) as line_count,
    settled_eur,
    cast(coalesce(settled_eur, 0) - coalesce(ledger_eur, 0) as decimal(28, 2)) as gap_eur,
    case
        when ledger.payment_id is null then 'not_in_ledger'
        when lines is null then 'not_settled'
        when lines > 1 then 'settled_twice'
        when (settled_eur = ledger_eur) is not true then 'amount_differs'
        else 'matched'
    end as outcome
from ledger
full join settled using (payment_id)
