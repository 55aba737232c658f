-- The 200 most frequent adjacent pairs of normalised terms in the deduplicated archive.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
d AS (SELECT DISTINCT post, usertag, time_date, label FROM post_archive),
t AS (SELECT list_filter(list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> ''), lambda x: NOT list_contains(sw.words, x)) AS toks FROM d, sw),
u AS (SELECT unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS bigram FROM t),
c AS (SELECT bigram, count(*) AS count FROM u GROUP BY bigram)
SELECT CAST(rank AS INTEGER) AS rank, bigram, CAST(count AS BIGINT) AS count FROM (
  SELECT bigram, count, row_number() OVER (ORDER BY count DESC, bigram) AS rank FROM c
) WHERE rank <= 200
