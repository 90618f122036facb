-- Settlement lines with amount and fee read as money.
select
    * exclude (amount, fee),
    try_cast(regexp_extract(
        columns(['amount', 'fee']), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    ) as decimal(18, 2)) as "\0"
from settlement_lines
