"""DuckDB reference queries for the two corpus jobs that are fully expressible in SQL. Tests check for parity."""

BENCHMARK_DECONTAMINATION = r"""
with texts as materialized (
    select *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from (
        select row_number() over () as row_no, doc_id as id, text from documents
        union all select null, item_id, text from benchmark
    )
), item_windows as (
    select distinct id as item_id, width, array_to_string(words[start : start + width - 1], ' ') as phrase
    from (
        select id, words, least(len(words), 10) as width, unnest(range(1, len(words) - width + 2)) as start
        from texts where row_no is null and len(words) > 0
    )
), document_windows as (
    select row_no, start, array_to_string(words[start : start + width - 1], ' ') as phrase
    from (
        select row_no, words, width, unnest(range(1, len(words) - width + 2)) as start
        from texts, (select distinct width from item_windows) where row_no is not null
    )
), hits as (
    select row_no, count(distinct word_no) as n_hit, list_sort(list(distinct item_id::varchar)) as item_ids
    from (
        select row_no, item_id, unnest(range(start, start + width)) as word_no
        from document_windows join item_windows using (phrase)
    )
    group by row_no
)
select id as doc_id, len(words) as n_words, coalesce(hits.n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256, hits.n_hit is not null as contaminated
from texts left join hits using (row_no)
where row_no is not null
"""

QUALITY_RULES = r"""
with texts as materialized (
    select row_number() over () as row_no, doc_id, lang, source, coalesce(text, '') as body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents
), repeated_windows as (
    select row_no, start from (select row_no, words, unnest(range(1, len(words) - 3)) as start from texts)
    qualify count(*) over (partition by row_no, array_to_string(words[start : start + 4], ' ')) > 1
), repeats as (
    select row_no, count(distinct word_no) as n
    from (select row_no, unnest(range(start, start + 5)) as word_no from repeated_windows) group by row_no
), counts as (
    select row_no, doc_id, lang, source, body, len(lines) as n_lines, len(words) as n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(n, 0) as n_repeat_words,
        n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
    from texts left join repeats using (row_no)
), signals as (
    select row_no, lang, source, base_failed, rule_no, rule, least_spread, two_sided, signal, 1.005 / 0.995 as growth,
        case when signal < 1e-6 then 0 else 2 * growth ** ceil(ln(signal) / ln(growth)) / (growth + 1) end as sketched
    from counts, lateral (values
        (1, 'word_length', word_chars / n_words, 0.25, true),
        (2, 'symbols', n_symbols / n_words, 0.0125, false),
        (3, 'duplicate_lines', n_dup_lines / n_lines, 0.05, false),
        (4, 'non_letters', len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) / word_chars, 0.03, false),
        (5, 'capitals', len(regexp_extract_all(body, '\p{Lu}')) / word_chars, 0.03, false)
    ) as rules(rule_no, rule, signal, least_spread, two_sided)
    where n_words > 0
), quartiles as (
    select rule, lang, source, grouping(lang, source) as level, quantile_disc(sketched, [0.25, 0.5, 0.75]) as q
    from signals where not base_failed
    group by rule, rollup (lang, source) having count(*) >= 50 or level = 3
), judged as (
    select row_no, rule_no, signals.rule, two_sided, least_spread, signal, arg_min(q, level) as q
    from signals join quartiles on signals.rule = quartiles.rule
        and (level = 3 or signals.lang is not distinct from quartiles.lang)
        and (level > 0 or signals.source is not distinct from quartiles.source)
    group by all
), failures as (
    select row_no, string_agg(rule, ',' order by rule_no) as rules from judged
    where if(two_sided, abs(signal - q[2]), signal - q[2]) > 8 * greatest(least(q[2] - q[1], q[3] - q[2]), least_spread)
    group by row_no
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    not base_failed and rules is null as kept, coalesce(rules, '') as failed_rules
from counts left join failures using (row_no)
"""
