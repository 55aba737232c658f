-- The 100 newest posts with a parseable time, ties to the smaller id.
SELECT CAST(rank AS INTEGER) AS rank, doc_id, time_date, usertag FROM (
  SELECT doc_id, time_date, usertag, row_number() OVER (ORDER BY try_strptime(replace(substr(time_date, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') DESC, doc_id) AS rank
  FROM post_archive WHERE try_strptime(replace(substr(time_date, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
) WHERE rank <= 100
