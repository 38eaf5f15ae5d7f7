"""DuckDB queries for the corpus jobs' output columns that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

ARCHIVE_RECORDS = """
WITH grouped AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages)
SELECT page_id, payload_bytes, if(page_id = last_page, 'response', 'revisit') AS record_type,
    nullif(last_page, page_id) AS refers_to
FROM grouped"""

SECRET_COUNTS = r"""
SELECT doc_id,
    len([found FOR found IN regexp_extract_all(coalesce(text, ''),
        '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1) IF len(found) >= 12])
        AS n_assign,
    len([found FOR found IN regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') IF len(found) >= 18]) AS n_access,
    len([found FOR found IN regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') IF len(found) >= 16]) AS n_hex
FROM documents"""

QUALITY_COUNTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start : start + 4]) AS times
    FROM parts, unnest(range(1, len(words) - 3)) AS starts(start)),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM windows, range(5) AS steps(step) WHERE times > 1 GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN repeated USING (doc_id)"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
parts AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start : start + 3], ' ') AS shingle
    FROM parts, unnest(range(1, greatest(len(words) - 2, 2))) AS starts(start) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, n AS n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes"""
