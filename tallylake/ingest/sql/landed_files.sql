-- uses: landed_rows
-- Every landed file with its digest, whether it is sound, and whether it is the first of its copies.
with verdicts as (
    select
        file_name,
        bool_and(if(
            source_row = 0,
            list_has_all(header, [
                'step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig',
                'nameDest', 'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud'
            ]),
            len(fields) = len(header)
                and regexp_full_match(fields[list_position(header, 'step')], ' *[+-]?[0-9]{1,6} *')
        )) as is_sound
    from landed_rows
    group by file_name
)
select
    file_name,
    env,
    landed_at,
    sha256(csv_text) as source_sha256,
    is_sound is true as is_sound,
    row_number() over (partition by source_sha256 order by landed_at, file_name) = 1 as is_first
from landing_files
left join verdicts using (file_name)
