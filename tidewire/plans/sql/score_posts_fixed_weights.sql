-- Linear stance score of every post: logistic of the summed token weights, thresholded at 0.5.
WITH sc_t AS (SELECT doc_id, list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> '') AS toks FROM post_archive),
sc_u AS (SELECT doc_id, unnest(toks) AS term FROM sc_t),
sc_s AS (SELECT sc_u.doc_id, sum(coalesce(w.weight, 0)) AS s FROM sc_u LEFT JOIN stance_weights w ON w.term = sc_u.term GROUP BY sc_u.doc_id),
scored AS (
  SELECT src.*,
         CASE WHEN src.post IS NULL THEN NULL ELSE 1.0 / (1.0 + exp(-coalesce(sc_s.s, 0))) END AS score,
         CASE WHEN src.post IS NULL THEN NULL WHEN coalesce(sc_s.s, 0) >= 0 THEN 1 ELSE 0 END AS prediction
  FROM post_archive src LEFT JOIN sc_s USING (doc_id)
)
SELECT doc_id, score, CAST(prediction AS INTEGER) AS prediction FROM scored
