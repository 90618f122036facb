-- uses: rule_inputs
with amounts as (
    select period, amount_eur as threshold_eur, count(*) filter (is_fraud) as fraud, count(*) - fraud as honest
    from rule_inputs
    where is_candidate
    group by period, amount_eur
),
totals as (select period, count(*) filter (is_fraud) as all_fraud from rule_inputs group by period)
select
    period,
    threshold_eur,
    cast(sum(fraud) over from_the_top - fraud as bigint) as caught,
    cast(sum(honest) over from_the_top - honest as bigint) as false_alarms,
    100 * caught / nullif(all_fraud, 0) as catch_rate_pct,
    100 * caught / nullif(caught + false_alarms, 0) as precision_pct
from amounts
join totals using (period)
window from_the_top as (partition by period order by threshold_eur desc)
