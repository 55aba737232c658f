-- Posts per label after deduplication and the smaller of the P and I counts.
WITH d AS (SELECT DISTINCT post, usertag, time_date, label FROM post_archive),
c AS (SELECT label, count(*) AS posts FROM d GROUP BY label)
SELECT label, CAST(posts AS BIGINT) AS posts,
       CAST(least(coalesce((SELECT posts FROM c WHERE label = 'P'), 0),
                  coalesce((SELECT posts FROM c WHERE label = 'I'), 0)) AS BIGINT) AS minority_size
FROM c
