-- uses: fact_transactions
select * from fact_transactions
