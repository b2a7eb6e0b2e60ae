"""Reference implementations of the corpus queries that can be expressed in plain DuckDB SQL."""

EXACT_DEDUP = r"""
with stripped as (
    select doc_id, length(coalesce(text, '')) as n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id, first_value(doc_id) over (partition by content order by n_points desc, doc_id) as keep_id,
    count(*) over (partition by content) as group_size, doc_id = keep_id as kept, sha256(content) as text_sha256
from stripped
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION = f"""
with split as materialized (select doc_id, {_WORDS} as words from documents),
items as (select item_id::varchar as item_id, {_WORDS} as words, least(len(words), 13) as width from benchmark),
windows as (
    select item_id, width, array_to_string(words[place : place + width - 1], ' ') as wording
    from (select *, unnest(range(1, len(words) - width + 2)) as place from items where width > 0)
),
onwards as (
    select doc_id, place,
        list(word) over (partition by doc_id order by place rows between current row and 12 following) as words
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split)
),
hit_words as (
    select doc_id, item_id, unnest(range(place, place + width)) as place
    from (
        select doc_id, place, width, array_to_string(words[1 : width], ' ') as wording
        from onwards join (select distinct width from windows) on len(words) >= width
    ) join windows using (width, wording)
),
found as (
    select doc_id, count(distinct place) as n, list_sort(list_distinct(list(item_id))) as item_ids
    from hit_words group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256,
    n_hit > 0 and 20 * n_hit >= n_words as contaminated
from split left join found using (doc_id)
"""
