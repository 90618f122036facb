select distinct sha256('dev-only-salt' || customer_id) as customer_key, customer_id
from (
    select nameorig as customer_id from raw_transactions
    union all
    select namedest from raw_transactions where starts_with(namedest, 'C')
)
