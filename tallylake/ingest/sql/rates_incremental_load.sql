-- uses: adopted_rates, winning_rates
select day as rate_date, * exclude (day), 0 as load_no from adopted_rates
union all
select *, if(day <= date '2025-02-14', 1, 2)
from winning_rates
where day between (select coalesce(max(day) + 1, date '2024-12-23') from adopted_rates) and date '2025-02-28'
