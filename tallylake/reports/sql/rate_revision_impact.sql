-- uses: fact_transactions, adopted_rates, winning_rates
with backfilled as (
    select day, usd_rate from winning_rates
    union all
    select day, usd_rate from adopted_rates anti join winning_rates using (day)
),
rerated as (
    select fact.*, if(event_date <= (select max(day) from backfilled), usd_rate, null) as revised_rate
    from fact_transactions as fact
    asof left join (select * from backfilled where usd_rate is not null) on day <= event_date
)
select
    event_date,
    eur_usd_rate as stored_rate,
    revised_rate,
    count(*) as txn_count,
    cast(coalesce(sum(amount_usd), 0) as decimal(28, 2)) as stored_usd,
    cast(
        coalesce(sum(try_cast(round(cast(amount_eur as decimal(20, 2)) * revised_rate, 2) as decimal(18, 2))), 0)
        as decimal(28, 2)
    ) as revised_usd,
    cast(revised_usd - stored_usd as decimal(28, 2)) as change_usd
from rerated
where eur_usd_rate is distinct from revised_rate
group by event_date, eur_usd_rate, revised_rate
