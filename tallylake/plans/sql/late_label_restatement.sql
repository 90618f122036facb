-- uses: fact_transactions, late_label_merge
with versions as (
    select 'old' as version, * from fact_transactions
    union all
    select 'new', fact.* replace (labeled.is_fraud as is_fraud, labeled.rule_outcome as rule_outcome)
    from fact_transactions as fact join late_label_merge as labeled using (txn_id)
),
by_type as (
    select
        version, 'agg_daily_by_type' as report, event_date as period, txn_type as item,
        count(*) filter (is_fraud) as fraud_count,
        coalesce(sum(amount_eur) filter (is_fraud), 0) as fraud_value_eur
    from versions
    group by all
),
by_day as (
    select
        version, 'agg_daily_fraud' as report, event_date as period,
        count(*) filter (is_fraud) as fraud_count,
        coalesce(sum(amount_eur) filter (is_fraud), 0) as fraud_value_attempted_eur,
        coalesce(sum(amount_eur) filter (is_fraud and not is_flagged), 0) as fraud_value_lost_eur,
        coalesce(sum(amount_usd) filter (is_fraud and not is_flagged), 0) as fraud_value_lost_usd
    from versions
    group by all
),
by_week as (
    select
        version, 'agg_rule_performance' as report, cast(date_trunc('week', event_date) as date) as period,
        count(*) filter (rule_outcome = 'caught') as caught,
        count(*) filter (rule_outcome = 'missed') as missed,
        count(*) filter (rule_outcome = 'false_alarm') as false_alarms
    from versions
    where event_date is not null
    group by all
),
ranks as (
    select
        version, 'rpt_suspicious_transactions' as report, event_date + 1 as period, txn_id as item,
        row_number() over (partition by version, event_date order by amount_eur desc nulls last, txn_id) as review_rank
    from versions
    where rule_outcome <> 'clean'
),
reports as (
    select version, report, period, item, cast(columns(* exclude (version, report, period, item)) as decimal(28, 2))
    from (from by_type union all by name from by_day union all by name from by_week union all by name from ranks)
)
select
    report, period, item, measure,
    max(figure) filter (version = 'old') as old_value,
    max(figure) filter (version = 'new') as new_value
from (unpivot reports on columns(* exclude (version, report, period, item)) into name measure value figure)
group by all
having old_value is distinct from new_value
