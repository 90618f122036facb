select
    txn_type,
    direction,
    case
        when lower(trim(can_be_fraud, ' ')) in ('true', 't', 'yes', 'y', '1') then true
        when lower(trim(can_be_fraud, ' ')) in ('false', 'f', 'no', 'n', '0') then false
    end as can_be_fraud,
    description
from txn_types
