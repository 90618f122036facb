-- The deciding label of every transaction that has one.
select source_sha256, source_row, is_fraud as verdict, labeled_at
from label_updates
where is_fraud is not null
qualify row_number() over (partition by source_sha256, source_row order by labeled_at desc, label_id desc) = 1
