-- uses: silver_transactions
select
    event_ts, sender_key, receiver_key, amount_eur,
    count(*) as row_count,
    count(distinct source_sha256) as file_count
from silver_transactions
group by all
having count(*) > 1
