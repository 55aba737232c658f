-- Precision, recall, F1 and support per class on the hand-labelled posts, with macro and weighted means.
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
c AS (
  SELECT count(*) FILTER (WHERE target = 0 AND prediction = 0) AS n00,
         count(*) FILTER (WHERE target = 0 AND prediction = 1) AS n01,
         count(*) FILTER (WHERE target = 1 AND prediction = 0) AS n10,
         count(*) FILTER (WHERE target = 1 AND prediction = 1) AS n11
  FROM scored
),
k AS (
  SELECT '0' AS class, CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00 / (n00 + n10) END AS precision,
         CASE WHEN n00 + n01 = 0 THEN 0.0 ELSE n00 / (n00 + n01) END AS recall, n00 + n01 AS support FROM c
  UNION ALL
  SELECT '1', CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11 / (n11 + n01) END,
         CASE WHEN n11 + n10 = 0 THEN 0.0 ELSE n11 / (n11 + n10) END, n11 + n10 FROM c
),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM k)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       CAST(sum(support) AS BIGINT) FROM f
