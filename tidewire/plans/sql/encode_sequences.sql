-- Each deduplicated stance post as 280 vocabulary ids (1 unknown), zero-padded on the right.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
d AS (SELECT DISTINCT post, usertag, time_date, label FROM post_archive WHERE label IN ('P', 'I')),
u AS (SELECT unnest(list_filter(list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> ''), lambda x: NOT list_contains(sw.words, x))) AS term FROM d, sw),
c AS (SELECT term, count(*) AS freq FROM u GROUP BY term),
vocab AS (SELECT term, CAST(rank + 1 AS INTEGER) AS term_id, CAST(freq AS BIGINT) AS freq FROM (
  SELECT term, freq, row_number() OVER (ORDER BY freq DESC, term) AS rank FROM c
) WHERE rank <= 9998),
p AS (
  SELECT doc_id, list_filter(list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> ''), lambda x: NOT list_contains(sw.words, x)) AS toks FROM (
  SELECT doc_id, post, usertag, time_date, label, saved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post, usertag, time_date, label ORDER BY saved_at, doc_id) AS rn
    FROM post_archive
  ) WHERE rn = 1
  ), sw WHERE label IN ('P', 'I') AND post IS NOT NULL
),
pu AS (SELECT doc_id, unnest(toks[1:280]) AS term, generate_subscripts(toks[1:280], 1) AS pos FROM p),
ids AS (
  SELECT pu.doc_id, list(coalesce(v.term_id, 1) ORDER BY pu.pos) AS ids
  FROM pu LEFT JOIN vocab v ON v.term = pu.term GROUP BY pu.doc_id
)
SELECT p.doc_id,
       list_concat(coalesce(ids.ids, []), list_transform(range(280 - coalesce(len(ids.ids), 0)), lambda x: 0)) AS token_ids
FROM p LEFT JOIN ids USING (doc_id)
