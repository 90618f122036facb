with runs as (
    select
        *,
        row_number() over (partition by job_name, env order by finished_at, run_id)
            - row_number() over (
                partition by job_name, env, status = 'success', message, error_message order by finished_at, run_id
            ) as island,
        min(finished_at) filter (status = 'success')
            over (partition by job_name, env order by finished_at desc, run_id desc) as next_success
    from (select distinct * from run_log where step = 'pipeline')
)
select
    first(run_id order by finished_at, run_id) as run_id,
    job_name,
    env,
    count(*) as failed_runs,
    min(finished_at) as first_failed_at,
    max(finished_at) as last_failed_at,
    min(next_success) as recovered_at
from runs
where status <> 'success'
group by job_name, env, message, error_message, island
