-- Raw transactions with their numbers read and empty text as null.
select
    source_sha256,
    source_row,
    nullif(columns(['txn_type', 'nameorig', 'namedest']), '') as "\0",
    cast(nullif(regexp_extract(
        columns(['step', 'isfraud', 'isflaggedfraud']), '^ *([+-]?[0-9]{1,6}) *$', 1
    ), '') as integer) as "\0",
    try_cast(regexp_extract(
        columns(['amount', 'oldbalanceorg', 'newbalanceorig', 'oldbalancedest', 'newbalancedest']),
        '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    ) as decimal(18, 2)) as "\0"
from raw_transactions
