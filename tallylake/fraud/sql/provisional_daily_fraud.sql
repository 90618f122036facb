-- uses: silver_transactions
with known as (
    select source_sha256, source_row, last(is_fraud order by labeled_at, label_id) as verdict
    from label_updates
    where is_fraud is not null and labeled_at < timestamptz '2025-03-15 00:00:00+00'
    group by all
),
labeled as (
    select *, coalesce(verdict, is_fraud) as restated
    from silver_transactions
    left join known using (source_sha256, source_row)
)
select
    event_date,
    count(*) as txn_count,
    count(*) filter (is_fraud) as first_fraud_count,
    count(*) filter (restated) as fraud_count,
    cast(coalesce(sum(amount_eur) filter (restated), 0) as decimal(28, 2)) as fraud_value_attempted_eur,
    cast(coalesce(sum(amount_eur) filter (restated and not is_flagged), 0) as decimal(28, 2)) as fraud_value_lost_eur,
    event_date + 60 >= date '2025-03-15' as is_provisional
from labeled
group by event_date
