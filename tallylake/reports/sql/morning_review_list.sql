-- uses: rpt_suspicious_transactions
select review_rank, * exclude (review_rank, txn_id)
from rpt_suspicious_transactions
qualify review_date = max(review_date) over ()
