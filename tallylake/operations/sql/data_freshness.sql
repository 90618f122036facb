-- uses: dim_date, silver_transactions
select
    (select min(date_key) from dim_date) as first_day,
    (select max(date_key) from dim_date) as last_day,
    max(event_date) as data_up_to,
    max(ingested_at) as last_ingested_at
from silver_transactions
