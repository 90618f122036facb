-- uses: silver_transactions
select 'amount_not_negative' as check_name, txn_id, txn_type, amount_eur
from silver_transactions
where amount_eur < 0
union all
select 'amount_within_limit_except_transfers', txn_id, txn_type, amount_eur
from silver_transactions
where amount_eur not between 0 and 10000000 and txn_type <> 'TRANSFER'
