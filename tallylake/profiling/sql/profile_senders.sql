select
    count(*) as row_count,
    count(*) filter (nth = 1) as distinct_senders,
    count(*) filter (nth > 1) as repeat_sender_rows,
    max(nth) as max_tx_by_one_sender
from (select row_number() over (partition by nameorig) as nth from raw_transactions where nameorig <> '')
