-- uses: typed_source
select
    min(amount) as min_amount,
    max(amount) as max_amount,
    cast(
        cast(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // nullif(2 * count(*), 0)) as decimal(20, 0)) * 0.01
        as decimal(18, 2)
    ) as avg_amount,
    count(*) filter (cents = 0) as zero_amounts,
    count(*) filter (cents < 0) as negative_amounts
from (select amount, cast(cast(amount as decimal(22, 2)) * 100 as hugeint) as cents from typed_source)
where amount is not null
