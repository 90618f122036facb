-- uses: landed_rows, landed_files
with cells as (
    select file_name, unnest(header) as name, unnest(fields) as text from landed_rows where source_row > 0
),
numbers as (
    select
        *,
        try_cast(regexp_extract(
            text,
            if(
                name in ('step', 'isFraud', 'isFlaggedFraud'),
                '^ *[+-]?[0-9]{1,6} *$',
                '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'
            )
        ) as decimal(18, 2)) as number
    from cells
    where name in (
        'step', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest',
        'isFraud', 'isFlaggedFraud'
    )
),
figures as (
    select
        file_name,
        count(*) filter (name = 'step') as row_count,
        cast(min(number) filter (name = 'step') as integer) as first_step,
        cast(max(number) filter (name = 'step') as integer) as last_step,
        cast(sum(number) filter (name = 'amount') as decimal(28, 2)) as total_amount,
        count(*) filter (name = 'amount' and number is null) as null_amounts,
        count(*) filter (name = 'isFraud' and number = 1) as fraud_rows
    from landed_files
    left join numbers using (file_name)
    where is_sound
    group by file_name
    having count(*) filter (text <> '' and number is null) = 0
)
select file_name, row_count is not null as accepted, figures.* exclude (file_name)
from landing_files
left join figures using (file_name)
