with prod as (
    select *, cast(timezone('UTC', started_at) as date) as due_date from run_log where env = 'prod'
),
due as (
    select
        job_name,
        cast(unnest(generate_series(min(due_date), (select max(due_date) from prod), interval 1 day)) as date)
            as due_date
    from prod
    group by job_name
)
select
    job_name,
    due_date,
    min(finished_at) filter (step = 'pipeline' and status = 'success') as ready_at,
    case when ready_at is not null then 'late' when count(step) = 0 then 'no_run' else 'no_success' end as reason
from due
left join prod using (job_name, due_date)
group by job_name, due_date
having ready_at is null or timezone('UTC', ready_at) > due_date + interval 450 minute
