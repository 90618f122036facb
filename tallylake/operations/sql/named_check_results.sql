select
    *,
    regexp_replace(unique_id, '^([^.]*\.){1,2}', '') as name,
    coalesce(cast(failures as varchar), 'unknown') as failures_text
from check_results
