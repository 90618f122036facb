-- uses: rule_inputs
select
    period,
    rule_name,
    count(*) filter (is_fraud and fired) as caught,
    count(*) filter (is_fraud and not fired) as missed,
    count(*) filter (is_fraud is not true and fired) as false_alarms,
    cast(coalesce(sum(amount_eur) filter (is_fraud and not fired), 0) as decimal(28, 2)) as missed_eur,
    (20001 * caught + missed) // nullif(2 * (caught + missed), 0) / 1e2 as catch_rate_pct,
    (20001 * caught + false_alarms) // nullif(2 * (caught + false_alarms), 0) / 1e2 as precision_pct
from (
    select *, 'current' as rule_name, is_flagged is true as fired from rule_inputs
    union all
    select *, 'account_emptied', is_predicted from rule_inputs
)
group by period, rule_name
