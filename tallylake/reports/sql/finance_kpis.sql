-- uses: headline_ranges, fact_transactions
select
    date_range,
    count(txn_id) as txn_count,
    cast(coalesce(sum(amount_eur), 0) as decimal(28, 2)) as value_eur,
    cast(coalesce(sum(amount_usd), 0) as decimal(28, 2)) as value_usd,
    cast(coalesce(sum(amount_eur) filter (is_fraud and not is_flagged), 0) as decimal(28, 2)) as lost_eur
from headline_ranges
left join fact_transactions on event_date between first_day and last_day
group by date_range
