-- uses: landed_files, loaded_file_days
with manifests as (
    select
        source_sha256,
        file_name as source_file,
        cast(coalesce(sum(row_count), 0) as bigint) as total_rows,
        coalesce(string_agg(event_date || '=' || row_count, ',' order by event_date), '') as day_rows
    from landed_files
    left join loaded_file_days using (source_sha256)
    where is_sound and is_first
    group by all
)
select
    file_name,
    source_sha256,
    case
        when not is_sound then 'broken'
        when not is_first then 'skipped'
        when total_rows = 0 then 'empty'
        else 'loaded'
    end as status,
    source_file,
    total_rows,
    day_rows
from landed_files
left join manifests using (source_sha256)
