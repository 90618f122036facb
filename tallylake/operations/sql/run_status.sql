-- uses: recent_runs
select
    job_name, env, run_id, status, finished_at, duration_s, error_message,
    max(finished_at) filter (status = 'success') over (partition by job_name, env) as last_success_at
from recent_runs
qualify recency = 1
