with jobs as (
    select
        env,
        cast(timezone('UTC', started_at) as date) as run_date,
        count(distinct run_id) filter (step = 'pipeline' and status <> 'success') as failures,
        min(finished_at) filter (step = 'pipeline' and status = 'success') as ready_at,
        sum(rows_out) filter (step = 'transactions_to_bronze' and status = 'success') as new_rows
    from (select distinct * from run_log)
    group by env, run_date, job_name
)
select
    env,
    run_date,
    count(*) as jobs_started,
    count(ready_at) as jobs_succeeded,
    cast(sum(failures) as bigint) as failed_runs,
    cast(coalesce(sum(new_rows), 0) as bigint) as rows_loaded,
    max(ready_at) as last_ready_at
from jobs
group by env, run_date
