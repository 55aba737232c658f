-- Run labels of deduplicated posts against their hashtag weak labels.
WITH d AS (
  SELECT doc_id, post, usertag, time_date, label, saved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post, usertag, time_date, label ORDER BY saved_at, doc_id) AS rn
    FROM post_archive
  ) WHERE rn = 1
), h AS (SELECT doc_id, unnest(list_distinct(list_transform(regexp_extract_all(post, '#[A-Za-z0-9_]+'), lambda x: lower(x)))) AS tag FROM d),
m AS (SELECT h.doc_id, count(*) AS n_tags, count(DISTINCT lt.label) AS n_labels, min(lt.label) AS lab
      FROM h JOIN label_tags lt ON lt.tag = h.tag GROUP BY h.doc_id),
o AS (
  SELECT d.label,
         CASE WHEN d.post IS NULL OR coalesce(m.n_tags, 0) = 0 THEN 'none'
              WHEN m.n_labels = 1 THEN m.lab ELSE 'conflict' END AS outcome
  FROM d LEFT JOIN m USING (doc_id)
)
SELECT label, outcome, CAST(count(*) AS BIGINT) AS posts FROM o GROUP BY label, outcome
