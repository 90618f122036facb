with runs as (
    select
        run_id,
        last(log order by started_at, step) as last_step,
        bool_and(status = 'success') and bool_or(step = 'model_build') as is_complete,
        count(*) as steps,
        min(started_at) as started_at,
        max(finished_at) as finished_at
    from (select distinct * from run_log) as log
    group by run_id
    having not bool_or(step = 'pipeline')
)
select
    run_id,
    last_step.job_name,
    last_step.env,
    if(is_complete, 'success', 'failed') as status,
    started_at,
    finished_at,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 as duration_s,
    if(is_complete, steps || ' steps', 'stopped at ' || last_step.step) as message,
    last_step.error_message
from runs
