-- uses: landed_rows, landed_files
-- The rows that each sound file brings in, per day.
select
    date '2025-01-01'
        + cast(floor((cast(fields[list_position(header, 'step')] as integer) - 1) / 24) as integer) as event_date,
    source_sha256,
    count(*) as row_count,
    min(source_row) as first_row,
    max(source_row) as last_row
from landed_rows
join landed_files using (file_name)
where is_sound and is_first and source_row > 0
group by all
