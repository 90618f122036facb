-- uses: winning_rates
select day as rate_date, * exclude (day)
from winning_rates
where day between date '2024-12-23' and date '2025-03-31'
