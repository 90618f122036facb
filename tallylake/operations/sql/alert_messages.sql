-- uses: named_check_results
-- The alerts of the run history, without their title and hint.
with log as (select distinct * from run_log),
steps as (
    select
        run_id,
        count(*) filter (status = 'success') as done,
        string_agg(step, ', ' order by started_at, step) filter (status = 'success') as done_names,
        first(step order by started_at, step) filter (status <> 'success') as failed_step
    from log
    where step <> 'pipeline'
    group by run_id
),
alerts (run_id, severity, unique_id, step, message, completed_steps) as (
    select
        run_id,
        if(status = 'success', 'info', 'critical'),
        null,
        if(status = 'success', null, failed_step),
        if(
            status = 'success',
            format(
                'All {} steps completed in {}s.',
                coalesce(done, 0),
                cast(round((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) as bigint)
            ),
            error_message
        ),
        coalesce(done_names, 'none')
    from log
    left join steps using (run_id)
    where step = 'pipeline'
    union all
    select run_id, 'warning', unique_id, 'model_build', name || ': ' || failures_text || ' rows', null
    from named_check_results
    where status = 'warn' and run_id in (select run_id from log where step = 'model_build' and status = 'success')
)
select * replace (if(length(message) > 4000, left(message, 3997) || '...', message) as message) from alerts
