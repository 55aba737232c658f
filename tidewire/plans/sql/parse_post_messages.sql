-- Every broker record parsed into post fields, with a flag for values that are not JSON objects.
-- A bare NaN label is read as null.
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
)
SELECT topic, msg_partition, msg_offset, usertag, text, time_date, label, corrupt FROM fields
