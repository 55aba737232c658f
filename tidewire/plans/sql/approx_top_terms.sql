-- The 200 most frequent clean terms over every post, counted exactly (an estimate may differ by 1%).
WITH u AS (SELECT unnest(list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> '')) AS term FROM post_archive),
c AS (SELECT term, count(*) AS n FROM u GROUP BY term)
SELECT term, CAST(n AS DOUBLE) AS est_count FROM (
  SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM c
) WHERE rank <= 200
