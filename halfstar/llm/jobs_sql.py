"""DuckDB statements for the reports of :mod:`halfstar.llm.jobs` that have one exact result.

They follow the definitions literally, with no regard for scale, so that they are an independent check.
"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(length: str) -> str:
    """Return select expressions that explode ``words`` into one row per n-gram (``run``) with its ``start``."""
    starts = f"range(1, len(words) - {length} + 2)"
    ngrams = f"list_transform({starts}, lambda i: array_to_string(words[i:i + {length} - 1], ' '))"
    return f"unnest({starts}) AS start, unnest({ngrams}) AS run"


REPEATED_PASSAGE_REPORT = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents),
    windows AS (SELECT doc_id, {_ngrams_sql("35")} FROM split),
    repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        ANTI JOIN (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated) USING (doc_id, place)
        GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

CONTAMINATION_REPORT = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words FROM documents),
    items AS (
        SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words, least(len(words), 10) AS size
        FROM benchmark WHERE size > 0),
    hits AS (
        SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + size)) AS place
        FROM (SELECT doc_id, size, {_ngrams_sql("size")} FROM split, (SELECT DISTINCT size FROM items))
        JOIN (SELECT item_id, run FROM (SELECT item_id, {_ngrams_sql("size")} FROM items)) USING (run)),
    found AS (
        SELECT doc_id, count(DISTINCT place) AS words_hit, count(DISTINCT item) AS items_hit,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items_hit, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (doc_id)"""

NEAR_DUPLICATE_REPORT = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, run
        FROM (SELECT doc_id, {_ngrams_sql("least(len(words), 4)")} FROM split WHERE len(words) > 0)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (run)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id"""

COLLOCATION_REPORT = rf"""
WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
    counts AS (
        SELECT lang, run AS phrase, count(*) AS f
        FROM (SELECT lang, {_ngrams_sql("size")} FROM pieces, range(1, 4) AS sizes(size)) GROUP BY ALL),
    candidates AS (
        SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE f >= 10 AND len(words) > 1),
    cuts AS (
        SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
               CAST(1000000 * CAST(a AS HUGEINT) * a // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
        JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
        JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = cuts.lang AND longer.phrase != cuts.phrase AND 100 * longer.a >= 50 * cuts.a
          AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' '))
QUALIFY rank <= 2000"""

WORD_OCCURRENCES = f"(SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[a-zÀ-ÿ]+')) AS word FROM documents)"


def spelling_variants_sql(occurrences: str) -> str:
    """Return a query that groups the spelling variants in a table of words.

    Two words are neighbours if they match the same single-wildcard pattern.
    """
    return f"""
WITH RECURSIVE words AS (
        SELECT word, count(*) AS n FROM {occurrences} WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
    patterns AS (
        SELECT word, n, left(word, place) || '_' || substr(word, place + 1 + covered) AS pattern
        FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM words), range(2) AS blanks(covered)),
    near AS (
        SELECT DISTINCT a.word, b.word AS other, b.n FROM patterns a JOIN patterns b USING (pattern)
        WHERE a.word != b.word),
    nearest AS (
        SELECT word, count(*) AS others, first(other ORDER BY n DESC, other) AS best, max(n) AS most
        FROM near GROUP BY word),
    forms AS (
        SELECT word, if(most >= 2 * n, best, NULL) AS form, n, coalesce(others, 0) AS n_near,
               if(most >= 2 * n, most, NULL) AS form_n
        FROM words LEFT JOIN nearest USING (word)),
    roots AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL
        SELECT forms.word, root FROM forms JOIN roots ON forms.form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""


SPELLING_REPORT = spelling_variants_sql(WORD_OCCURRENCES)
