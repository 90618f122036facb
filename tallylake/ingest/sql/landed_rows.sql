-- Every line of every landed file, split into fields. The header has source_row 0.
with files as (
    select
        file_name,
        list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?(\n|$)'), lambda line: line <> ''
        ) as lines
    from landing_files
),
numbered as (select file_name, generate_subscripts(lines, 1) - 1 as source_row, unnest(lines) as line from files),
split as (
    select
        file_name,
        source_row,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: if(field like '"%"', replace(field[2:-2], '""', '"'), field)
        ) as fields
    from numbered
)
select *, first(fields) over (partition by file_name order by source_row) as header from split
