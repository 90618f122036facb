-- uses: agg_daily_fraud
select event_date, fraud_count, cast(fraud_value_lost_eur as double) / 1000000 as fraud_value_lost_eur_m
from agg_daily_fraud
where event_date is not null
