-- uses: adopted_rates, winning_rates
with loaded as (select * from winning_rates where day between date '2025-01-08' and date '2025-01-24')
select day as rate_date, * exclude (day), 'kept' as outcome from adopted_rates anti join loaded using (day)
union all
select *, if(day in (select day from adopted_rates), 'replaced', 'inserted') from loaded
