-- One row per group of archive rows equal on (post, usertag, time_date, label):
-- the first saved copy, with the group size.
SELECT doc_id, post, usertag, time_date, label, CAST(copies AS BIGINT) AS copies FROM (
  SELECT doc_id, post, usertag, time_date, label,
         count(*) OVER (PARTITION BY post, usertag, time_date, label) AS copies,
         row_number() OVER (PARTITION BY post, usertag, time_date, label ORDER BY saved_at, doc_id) AS rn
  FROM post_archive
) WHERE rn = 1
