-- uses: named_check_results
select
    run_id,
    array_to_string(
        list_transform(map_entries(histogram(status)), lambda entry: entry.key || '=' || entry.value), ', '
    ) as status_counts,
    count(*) filter (status in ('fail', 'error')) as failure_count,
    count(*) filter (status = 'warn') as warning_count,
    failure_count > 0 as is_blocked,
    array_to_string((
        list(name || ': ' || coalesce(nullif(message, ''), failures_text || ' failing rows') order by unique_id)
        filter (status in ('fail', 'error'))
    )[:10], chr(10)) as failure_text
from named_check_results
group by run_id
