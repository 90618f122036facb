-- uses: typed_source
select
    count(*) filter (flag = 1) as flagged_rows,
    count(*) filter (flag = 1 and follows_rule) as flagged_matching_rule,
    count(*) filter (follows_rule) as rows_matching_rule,
    count(*) filter (flag = 0 and follows_rule) as matching_rule_but_not_flagged,
    count(*) filter (flag = 1 and fraud = 1) as caught,
    count(*) filter (flag = 0 and fraud = 1) as missed,
    count(*) filter (flag = 1 and fraud = 0) as false_alarms,
    (20000 * caught + count(*) filter (fraud = 1)) // nullif(2 * count(*) filter (fraud = 1), 0) / 1e2
        as catch_rate_pct
from (
    select isflaggedfraud as flag, isfraud as fraud, txn_type = 'TRANSFER' and amount > 200000 as follows_rule
    from typed_source
)
