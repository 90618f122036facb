-- uses: typed_source
select
    (select count(*) from typed_source) as row_count,
    count(*) as distinct_rows,
    (select count(*) from typed_source) - count(*) as duplicate_rows
from (select distinct * exclude (source_sha256, source_row) from typed_source)
