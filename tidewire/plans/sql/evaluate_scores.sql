-- Accuracy and mean cross-entropy of the weights on deduplicated stance posts.
WITH d AS (
  SELECT doc_id, post, CASE label WHEN 'P' THEN 0 ELSE 1 END AS target FROM (
  SELECT doc_id, post, usertag, time_date, label, saved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post, usertag, time_date, label ORDER BY saved_at, doc_id) AS rn
    FROM post_archive
  ) WHERE rn = 1
  ) WHERE post IS NOT NULL AND label IN ('P', 'I')
), sc_t AS (SELECT doc_id, list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> '') AS toks FROM d),
sc_u AS (SELECT doc_id, unnest(toks) AS term FROM sc_t),
sc_s AS (SELECT sc_u.doc_id, sum(coalesce(w.weight, 0)) AS s FROM sc_u LEFT JOIN stance_weights w ON w.term = sc_u.term GROUP BY sc_u.doc_id),
scored AS (
  SELECT src.*,
         CASE WHEN src.post IS NULL THEN NULL ELSE 1.0 / (1.0 + exp(-coalesce(sc_s.s, 0))) END AS score,
         CASE WHEN src.post IS NULL THEN NULL WHEN coalesce(sc_s.s, 0) >= 0 THEN 1 ELSE 0 END AS prediction
  FROM d src LEFT JOIN sc_s USING (doc_id)
)
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-(target * ln(least(greatest(score, 1e-7), 1 - 1e-7)) + (1 - target) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS log_loss
FROM scored
