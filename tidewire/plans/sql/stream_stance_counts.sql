-- Distinct scored messages per topic and predicted side, with their mean score.
WITH raw AS (
  SELECT topic, msg_partition, msg_offset, msg_time, decode(msg_value) AS raw_value,
         regexp_replace(decode(msg_value), ':\s*NaN\s*([,}])', ':null\1', 'g') AS j
  FROM post_messages
),
valid AS (
  SELECT topic, msg_partition, msg_offset, msg_time, raw_value,
         CASE WHEN coalesce(json_valid(j), false) THEN j END AS sj
  FROM raw
),
parsed AS (
  SELECT topic, msg_partition, msg_offset, msg_time, raw_value,
         NOT coalesce(json_type(sj) = 'OBJECT', false) AS corrupt,
         sj AS j
  FROM valid
),
fields AS (
  SELECT topic, msg_partition, msg_offset, msg_time, raw_value, corrupt,
         CASE WHEN NOT corrupt THEN json_extract_string(j, '$.usertag') END AS usertag,
         CASE WHEN NOT corrupt THEN coalesce(json_extract_string(j, '$.text'), json_extract_string(j, '$.post')) END AS text,
         CASE WHEN NOT corrupt THEN try_strptime(replace(substr(json_extract_string(j, '$.time_date'), 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS time_date,
         CASE WHEN NOT corrupt AND json_extract_string(j, '$.label') <> 'NaN' THEN json_extract_string(j, '$.label') END AS label
  FROM parsed
),
d AS (SELECT DISTINCT topic, msg_partition, msg_offset, text FROM fields WHERE NOT corrupt),
k AS (SELECT row_number() OVER () AS rid, * FROM d),
sc_t AS (SELECT rid, list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> '') AS toks FROM k),
sc_u AS (SELECT rid, unnest(toks) AS term FROM sc_t),
sc_s AS (SELECT sc_u.rid, sum(coalesce(w.weight, 0)) AS s FROM sc_u LEFT JOIN stance_weights w ON w.term = sc_u.term GROUP BY sc_u.rid),
scored AS (
  SELECT src.*,
         CASE WHEN src.text IS NULL THEN NULL ELSE 1.0 / (1.0 + exp(-coalesce(sc_s.s, 0))) END AS score,
         CASE WHEN src.text IS NULL THEN NULL WHEN coalesce(sc_s.s, 0) >= 0 THEN 1 ELSE 0 END AS prediction
  FROM k src LEFT JOIN sc_s USING (rid)
)
SELECT topic, CAST(prediction AS INTEGER) AS prediction, CAST(count(*) AS BIGINT) AS posts, avg(score) AS mean_score
FROM scored GROUP BY topic, prediction
