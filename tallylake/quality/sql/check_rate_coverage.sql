-- uses: silver_transactions, silver_fx_rates
select event_date, unnest(['USD', 'GBP']) as quote_currency from silver_transactions
except
select rate_date, quote_currency from silver_fx_rates where rate is not null
