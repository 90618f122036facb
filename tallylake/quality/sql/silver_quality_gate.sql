-- uses: silver_transactions, silver_fx_rates, check_rate_coverage, check_flag_rule
with on_transactions as (
    select
        count(*) - count(columns([
            'txn_id', 'event_ts', 'event_date', 'txn_type', 'amount_eur', 'sender_key', 'is_fraud', 'is_flagged'
        ])) as "not_null.\0",
        count(distinct txn_type) filter (txn_type not in ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'CASH_IN', 'DEBIT'))
            as "accepted.txn_type",
        count(distinct receiver_type) filter (receiver_type not in ('customer', 'merchant'))
            as "accepted.receiver_type",
        count(*) filter (amount_eur < 0) as amount_not_negative,
        count(*) filter (amount_eur not between 0 and 10000000 and txn_type <> 'TRANSFER')
            as amount_within_limit_except_transfers,
        cast(count(*) <> (select count(*) from raw_transactions) as bigint) as row_count,
        (select count(*) from (select 1 from silver_transactions group by txn_id having count(txn_id) > 1))
            as "unique.txn_id",
        (select count(*) from check_flag_rule) as flag_rule
    from silver_transactions
),
on_rates as (
    select
        count(*) - count(columns(['rate_date', 'rate', 'is_filled'])) as "not_null.\0",
        count(distinct quote_currency) filter (quote_currency not in ('USD', 'GBP')) as "accepted.quote_currency",
        count(*) filter (rate < 0.000001) as fx_rate_positive,
        (select count(*) from (select 1 from silver_fx_rates group by rate_date, quote_currency having count(*) > 1))
            as rate_grain,
        (select count(*) from check_rate_coverage) as rate_coverage
    from silver_fx_rates
),
counted as (
    (unpivot on_transactions on columns(*) into name check_name value failures)
    union all
    (unpivot on_rates on columns(*) into name check_name value failures)
)
select *, if(failures = 0, 'pass', if(check_name = 'flag_rule', 'warn', 'fail')) as status from counted
