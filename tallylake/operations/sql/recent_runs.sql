select
    run_id,
    job_name,
    env,
    row_number() over (partition by job_name, env order by finished_at desc, run_id desc) as recency,
    status,
    started_at,
    finished_at,
    cast(cast(cast(duration_s as varchar) as decimal(18, 1)) as double) as duration_s,
    message,
    error_message
from (select distinct * from run_log where step = 'pipeline')
qualify recency <= 50
