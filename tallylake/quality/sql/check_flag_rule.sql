-- uses: silver_transactions
select txn_id, txn_type, amount_eur
from silver_transactions
where is_flagged and (txn_type <> 'TRANSFER' or amount_eur <= 200000)
