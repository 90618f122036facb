-- uses: dim_date, dim_txn_type, fact_transactions, agg_daily_fraud, agg_rule_performance
-- uses: rpt_suspicious_transactions, reconcile_layers
with key_columns (table_name, column_name) as (
    values
        ('dim_date', 'date_key'), ('dim_txn_type', 'txn_type'), ('fact_transactions', 'txn_id'),
        ('agg_daily_fraud', 'event_date'), ('agg_rule_performance', 'week_start'),
        ('rpt_suspicious_transactions', 'txn_id')
),
key_values (table_name, key_value) as (
    select 'dim_date', cast(date_key as varchar) from dim_date
    union all select 'dim_txn_type', txn_type from dim_txn_type
    union all select 'fact_transactions', txn_id from fact_transactions
    union all select 'agg_daily_fraud', cast(event_date as varchar) from agg_daily_fraud
    union all select 'agg_rule_performance', cast(week_start as varchar) from agg_rule_performance
    union all select 'rpt_suspicious_transactions', txn_id from rpt_suspicious_transactions
),
key_counts as (
    select *
    from key_columns
    left join (select *, count(*) as copies from key_values group by all) using (table_name)
),
on_fact as (
    select
        count(*) - count(columns(['event_date', 'eur_usd_rate', 'amount_usd'])) as "not_null.\0",
        count(distinct rule_outcome) filter (rule_outcome not in ('caught', 'missed', 'false_alarm', 'clean'))
            as "accepted.rule_outcome",
        count(event_date) filter (event_date not in (select date_key from dim_date)) as "relationship.event_date",
        count(txn_type) filter (txn_type not in (select txn_type from dim_txn_type)) as "relationship.txn_type",
        (select count(*) from reconcile_layers where not agrees and layer like 'fact%') as reconciles_to_silver,
        (select count(*) from reconcile_layers where not agrees and layer like 'agg%') as reports_reconcile
    from fact_transactions
),
counted (table_name, check_name, found) as (
    select table_name, 'not_null.' || column_name, max(copies) filter (key_value is null) from key_counts group by all
    union all
    select table_name, 'unique.' || column_name, count(key_value) filter (copies > 1) from key_counts group by all
    union all
    select 'dim_txn_type', 'accepted.direction', count(distinct direction)
    from dim_txn_type where direction not in ('in', 'out')
    union all
    select 'rpt_suspicious_transactions', 'not_null.sender_customer_id', count(*) - count(sender_customer_id)
    from rpt_suspicious_transactions
    union all
    select 'fact_transactions', * from (unpivot on_fact on columns(*))
)
select table_name, check_name, coalesce(found, 0) as failures, if(failures = 0, 'pass', 'fail') as status
from counted
