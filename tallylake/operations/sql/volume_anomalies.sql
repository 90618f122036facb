-- uses: dim_date, silver_transactions
with days as (
    select date_key as event_date, count(txn_id) as txn_count
    from dim_date
    left join silver_transactions on silver_transactions.event_date = date_key
    group by date_key
)
select
    event_date,
    txn_count,
    if(count(*) over week_before = 7, cast(median(txn_count) over week_before as bigint), null) as normal_count,
    case
        when normal_count is null then 'unknown'
        when 2 * txn_count < normal_count then 'low'
        when txn_count > 2 * normal_count then 'high'
        else 'normal'
    end as verdict
from days
window week_before as (order by event_date rows between 7 preceding and 1 preceding)
