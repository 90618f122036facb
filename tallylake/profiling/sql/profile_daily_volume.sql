-- uses: silver_transactions
select
    count(*) as day_count,
    min(size) as min_rows_per_day,
    max(size) as max_rows_per_day,
    first(event_date order by size, event_date) as quietest_day,
    first(event_date order by size desc, event_date) as busiest_day
from (select event_date, count(*) as size from silver_transactions where event_date is not null group by all)
