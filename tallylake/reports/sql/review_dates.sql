-- uses: rpt_suspicious_transactions
select distinct review_date, dense_rank() over (order by review_date desc nulls last) as recency
from rpt_suspicious_transactions
