select *, if(total_rows = 0, 'empty', 'incomplete') as reason
from (
    select
        source_sha256,
        source_file,
        total_rows,
        (select count(*) from raw_transactions as raw where raw.source_sha256 = manifest.source_sha256) as stored_rows
    from load_manifests as manifest
)
where total_rows = 0 or total_rows <> stored_rows
