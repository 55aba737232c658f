-- Each post as is (variant 0) and with its label hashtags removed (variant 1).
WITH tl AS (SELECT list(tag) AS tags FROM label_tags)
SELECT doc_id, 0 AS variant, post FROM post_archive WHERE post IS NOT NULL
UNION ALL
SELECT doc_id, 1 AS variant,
       array_to_string(list_filter(regexp_split_to_array(post, '[\t-\r\x1c-\x20\x85\p{Z}]+'), lambda x: x <> '' AND NOT list_contains(tl.tags, lower(x))), ' ') AS post
FROM post_archive, tl WHERE post IS NOT NULL
