-- uses: recent_runs
select
    run_id,
    step,
    job_name,
    env,
    row_number() over (partition by run_id order by started_at, step) as step_no,
    status,
    started_at,
    cast(cast(cast(duration_s as varchar) as decimal(18, 1)) as double) as duration_s,
    rows_in,
    rows_out,
    ifnull(error_message, message) as detail
from (select distinct * from run_log where step <> 'pipeline')
where run_id in (select run_id from recent_runs where recency = 1)
