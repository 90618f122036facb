with expected as (
    select source_sha256, source_file, unnest(generate_series(1, total_rows)) as source_row from load_manifests
),
missing as (
    select *, source_row - row_number() over (partition by source_sha256 order by source_row) as island
    from expected
    anti join raw_transactions using (source_sha256, source_row)
)
select source_sha256, source_file, min(source_row) as first_row, max(source_row) as last_row, count(*) as row_count
from missing
group by source_sha256, source_file, island
