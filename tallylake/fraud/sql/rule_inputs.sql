-- uses: silver_transactions
-- Transactions with their test period and what the account-emptied rule makes of them.
select
    *,
    case
        when event_date between date '2025-01-01' and date '2025-01-20' then 'design'
        when event_date between date '2025-01-21' and date '2025-01-31' then 'evaluation'
        else 'other'
    end as period,
    txn_type in ('TRANSFER', 'CASH_OUT') and sender_balance_after = 0 and amount_eur is not null as is_candidate,
    (is_candidate and amount_eur > 100000) is true as is_predicted
from silver_transactions
