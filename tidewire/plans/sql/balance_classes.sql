-- The first m deduplicated posts of each stance class by (saved_at, doc_id), m the smaller class size.
WITH d AS (
  SELECT doc_id, post, usertag, time_date, label, saved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post, usertag, time_date, label ORDER BY saved_at, doc_id) AS rn
    FROM post_archive
  ) WHERE rn = 1
), s AS (SELECT * FROM d WHERE label IN ('P', 'I')),
mm AS (SELECT least(count(*) FILTER (WHERE label = 'P'), count(*) FILTER (WHERE label = 'I')) AS m FROM s),
r AS (SELECT doc_id, label, row_number() OVER (PARTITION BY label ORDER BY saved_at, doc_id) AS rank FROM s)
SELECT doc_id, label, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= (SELECT m FROM mm)
