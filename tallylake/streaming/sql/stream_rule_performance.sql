-- uses: agg_rule_performance
select week_start, txn_count, caught, missed, false_alarms, catch_rate_pct, precision_pct from agg_rule_performance
