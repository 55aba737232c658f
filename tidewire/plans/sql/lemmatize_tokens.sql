-- Each normalised token with its lemma for its coarse class.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
t AS (SELECT doc_id, list_filter(list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> ''), lambda x: NOT list_contains(sw.words, x)) AS toks FROM post_archive, sw),
u AS (SELECT doc_id, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS pos FROM t),
best AS (
  SELECT term, tag FROM (
    SELECT term, tag, row_number() OVER (PARTITION BY term ORDER BY freq DESC, tag) AS rn FROM pos_lexicon
  ) WHERE rn = 1
),
tagged AS (
  SELECT u.doc_id, CAST(u.pos AS INTEGER) AS pos, u.token, coalesce(b.tag, 'NN') AS tag
  FROM u LEFT JOIN best b ON b.term = u.token
),
coarse AS (
  SELECT *, CASE WHEN tag LIKE 'J%' THEN 'a' WHEN tag LIKE 'N%' THEN 'n' WHEN tag LIKE 'R%' THEN 'r'
                 WHEN tag LIKE 'V%' THEN 'v' ELSE 'n' END AS coarse
  FROM tagged
),
lem AS (SELECT DISTINCT term, pos, lemma FROM lemma_lexicon)
SELECT c.doc_id, c.pos, c.token, c.coarse, coalesce(l.lemma, c.token) AS lemma
FROM coarse c LEFT JOIN lem l ON l.term = c.token AND l.pos = c.coarse
