-- uses: typed_source
select coalesce(columns(* exclude (source_sha256, source_row, source_file, ingested_at)), '') as "\0"
from raw_transactions
semi join (select * from typed_source where step <= 24) using (source_sha256, source_row)
