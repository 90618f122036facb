-- uses: typed_source
select
    count(*) as row_count,
    min(step) as first_step,
    max(step) as last_step,
    count(distinct step) as distinct_steps,
    count(*) - count(step) as null_step,
    count(*) - count(txn_type) as null_type,
    count(*) - count(amount) as null_amount,
    count(*) - count(nameorig) as null_nameorig,
    count(*) - count(namedest) as null_namedest,
    count(*) - count(isfraud) as null_isfraud
from typed_source
