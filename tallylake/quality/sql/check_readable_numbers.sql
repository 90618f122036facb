-- uses: typed_source
with texts as (
    unpivot raw_transactions on amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest
    into name column_name value raw_value
),
numbers as (
    unpivot typed_source on amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest
    into name column_name value number
)
select source_sha256, source_row, column_name, source_file, raw_value
from texts
anti join numbers using (source_sha256, source_row, column_name)
