-- Every pair of documents that share a shingle is compared, and links are followed to their end.
with recursive tokenised as (
    select
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n from tokenised),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over next_five as shingle
    from words
    window next_five as (partition by doc_id order by place rows between current row and 4 following)
    qualify place = 1 or place + 4 <= n
),
sizes as (select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by doc_id),
shared as (
    select one.doc_id, other.doc_id as partner, count(*) as n
    from shingles as one join shingles as other on one.shingle = other.shingle and one.doc_id <> other.doc_id
    group by all
),
links as (
    select shared.doc_id, partner
    from shared
    join sizes as one on one.doc_id = shared.doc_id
    join sizes as other on other.doc_id = partner
    where 100 * shared.n >= 80 * (one.n + other.n - shared.n)
),
reached (doc_id, origin) as (
    select doc_id, doc_id from documents
    union
    select partner, origin from reached join links using (doc_id) where origin < partner
)
select
    doc_id,
    n as n_shingles,
    (select min(origin) from reached where reached.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where links.doc_id = sizes.doc_id) as n_links
from sizes
