"""Reference implementations of selected reports in DuckDB SQL over the corpus tables. These queries do not scale."""

_ASCII_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next FROM texts),
shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle FROM placed WHERE next IS NOT NULL OR n = 1),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shares AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
           GROUP BY ALL),
links AS (SELECT a, b FROM shares JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
          WHERE 100 * shared >= 80 * (x.size + y.size - shared)),
reach AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, size
"""

URL_VERDICTS = f"""
WITH rules (action, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')),
urls AS (SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
                coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
         FROM pages),
spellings AS (SELECT *, unnest([host, regexp_replace(host, '(?s)^.*@|[.]?(:[0-9]*)?$', '', 'g')]) AS spelling
              FROM urls),
winners AS (SELECT DISTINCT ON (page_id) page_id, action, if(spelling = host, rule_host || rule_path, NULL) AS rule
            FROM spellings JOIN rules ON ends_with('.' || spelling, '.' || rule_host) AND starts_with(path, rule_path)
            ORDER BY spelling = host DESC, length(rule_host || rule_path) DESC)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM urls LEFT JOIN winners USING (page_id)
"""

_WORDS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAPS = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (SELECT item, size, words[start:start + size - 1] AS words
            FROM items, range(1, len(words) - size + 2) AS starts(start) WHERE size > 0),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
ahead AS (SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start
                                                 ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
          FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)),
runs AS (SELECT doc_id, start, words[:size] AS words FROM ahead, (SELECT DISTINCT size FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (words))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

SOURCE_DIVERGENCES = rf"""
WITH texts AS (SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text
               FROM documents),
uses AS (SELECT row_no, lang, source,
                unnest(regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
         FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
usual AS (SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (SELECT lang, source, term, count(row_no) AS n
           FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS (SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(sum((p - q) * (p - q) // q), 0) AS value
    FROM sources JOIN sources AS others(lang, item) USING (lang)
    LEFT JOIN shares USING (lang, source)
    LEFT JOIN shares AS theirs(lang, item, term, m, q) USING (lang, item, term)
    WHERE source <> item
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares JOIN usual USING (lang, term)
    WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""

INFILLING_EXAMPLES = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, sha256(concat('1:', doc_id)) AS digest FROM documents),
drawn AS (SELECT doc_id, text, regexp_extract_all(text, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
                 [('0x' || digest[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
          FROM texts),
cuts AS (SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
                CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                     WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
         FROM drawn),
parts AS (SELECT *, concat('<P>', array_to_string(units[:low], '')) AS prefix,
                 concat('<M>', array_to_string(units[low + 1:high], '')) AS middle,
                 concat('<S>', array_to_string(units[high + 1:], '')) AS suffix
          FROM cuts)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix) - 3) AS prefix_chars,
       if(form = 'plain', NULL, length(middle) - 3) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parts
"""
