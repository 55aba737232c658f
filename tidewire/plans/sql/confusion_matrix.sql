-- Actual against predicted class on the hand-labelled posts, every cell present.
WITH holdout AS (
  SELECT review_id, text, CASE label WHEN 'P' THEN 0 ELSE 1 END AS target
  FROM holdout_posts WHERE text IS NOT NULL AND label IN ('P', 'I')
), sc_t AS (SELECT review_id, list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> '') AS toks FROM holdout),
sc_u AS (SELECT review_id, unnest(toks) AS term FROM sc_t),
sc_s AS (SELECT sc_u.review_id, sum(coalesce(w.weight, 0)) AS s FROM sc_u LEFT JOIN stance_weights w ON w.term = sc_u.term GROUP BY sc_u.review_id),
scored AS (
  SELECT src.*,
         CASE WHEN src.text IS NULL THEN NULL ELSE 1.0 / (1.0 + exp(-coalesce(sc_s.s, 0))) END AS score,
         CASE WHEN src.text IS NULL THEN NULL WHEN coalesce(sc_s.s, 0) >= 0 THEN 1 ELSE 0 END AS prediction
  FROM holdout src LEFT JOIN sc_s USING (review_id)
),
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(target, prediction))
SELECT g.target, g.prediction, CAST(count(s.review_id) AS BIGINT) AS n
FROM grid g LEFT JOIN scored s ON s.target = g.target AND s.prediction = g.prediction
GROUP BY g.target, g.prediction
