-- Each author's newest post: latest parsed time (unparseable is oldest), latest save, smallest id.
SELECT usertag, doc_id, post, time_date FROM (
  SELECT usertag, doc_id, post, time_date,
         row_number() OVER (PARTITION BY usertag ORDER BY try_strptime(replace(substr(time_date, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, saved_at DESC, doc_id) AS rn
  FROM post_archive WHERE usertag IS NOT NULL
) WHERE rn = 1
