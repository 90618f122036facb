select side, nullif(account_id[1], '') as prefix, count(*) as row_count
from (select unnest(['sender', 'receiver']) as side, unnest([nameorig, namedest]) as account_id from raw_transactions)
group by all
