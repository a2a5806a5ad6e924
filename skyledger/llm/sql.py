"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from skyledger.llm.quantile_sketch import BUCKET_GROWTH_FACTOR, MIN_INDEXABLE_VALUE
from skyledger.llm.url_filter import SOFT_TERMS, STRICT_TERMS

DOCUMENT_QUALITY = rf"""
WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY 1
), signals AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        len(lines) AS n_lines, len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals
    FROM split LEFT JOIN repeated USING (doc_id)
), measured AS (
    SELECT *, if(base_failed, NULL,
        2 * pow({BUCKET_GROWTH_FACTOR}, ceil(ln(greatest(value, {MIN_INDEXABLE_VALUE})) / ln({BUCKET_GROWTH_FACTOR}))) / ({BUCKET_GROWTH_FACTOR}::DOUBLE + 1)) AS sketched
    FROM (
        SELECT doc_id, lang, source, base_failed, unnest([1, 2, 3, 4, 5]) AS rule_no,
            unnest(['word_length', 'symbols', 'capitals', 'repeated_lines', 'repeated_words']) AS rule,
            unnest([0.5, 0.03, 0.05, 0.12, 0.1]) AS min_spread,
            unnest([word_chars / n_words, n_symbols / n_words, n_capitals / word_chars, n_dup_lines / n_lines,
                    n_repeat_words / n_words]) AS value
        FROM signals WHERE n_words > 0
    )
), fenced AS (
    SELECT *, CASE WHEN count(sketched) OVER own = 0 THEN NULL
        WHEN count(sketched) OVER own >= 50 THEN quantile_disc(sketched, [0.25, 0.75]) OVER own
        WHEN count(sketched) OVER spoken >= 50 THEN quantile_disc(sketched, [0.25, 0.75]) OVER spoken
        ELSE quantile_disc(sketched, [0.25, 0.75]) OVER (PARTITION BY rule) END AS quartiles
    FROM measured WINDOW own AS (PARTITION BY rule, lang, source), spoken AS (PARTITION BY rule, lang)
), broken AS (
    SELECT doc_id, string_agg(rule, ',' ORDER BY rule_no) AS rules
    FROM (SELECT *, 3 * greatest(quartiles[2] - quartiles[1], min_spread) AS margin FROM fenced)
    WHERE value > quartiles[2] + margin OR (rule = 'word_length' AND value < quartiles[1] - margin) GROUP BY 1
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rules IS NULL AS kept, coalesce(rules, '') AS reasons
FROM signals LEFT JOIN broken USING (doc_id)
"""

URL_VERDICTS = rf"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id, coalesce(url, '') AS address, regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(address, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract_all(lower(coalesce(try(url_decode(address)), address)), '\pL+') AS words,
        len([word FOR word IN words IF word IN {list(STRICT_TERMS)}])::INT AS strict_hits,
        list_intersect(words, {list(SOFT_TERMS)}) AS soft
    FROM pages
), weighed AS (
    SELECT *, coalesce(list_sum([(MAP {SOFT_TERMS})[word] FOR word IN soft]), 0)::DOUBLE AS soft_weight FROM parsed
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule,
    coalesce(verdict, if(strict_hits > 0 OR (len(soft) >= 2 AND soft_weight >= 2), 'block', 'allow')) AS verdict,
    strict_hits, len(soft)::INT AS soft_hits, soft_weight
FROM weighed page
LEFT JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.steps, other.steps)::BIGINT AS score
    FROM usable asking JOIN usable other ON other.vec_id <> asking.vec_id WHERE asking.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""
