-- Weak labels from the label hashtags of each post.
WITH h AS (SELECT doc_id, unnest(list_distinct(list_transform(regexp_extract_all(post, '#[A-Za-z0-9_]+'), lambda x: lower(x)))) AS tag FROM post_archive),
m AS (SELECT h.doc_id, count(*) AS n_tags, count(DISTINCT lt.label) AS n_labels, min(lt.label) AS lab
      FROM h JOIN label_tags lt ON lt.tag = h.tag GROUP BY h.doc_id)
SELECT p.doc_id,
       CASE WHEN p.post IS NOT NULL AND m.n_labels = 1 THEN m.lab END AS weak_label,
       CASE WHEN p.post IS NULL OR coalesce(m.n_tags, 0) = 0 THEN 'none'
            WHEN m.n_labels = 1 THEN 'tagged' ELSE 'conflict' END AS status,
       CAST(CASE WHEN p.post IS NULL THEN 0 ELSE coalesce(m.n_tags, 0) END AS INTEGER) AS n_tags
FROM post_archive p LEFT JOIN m USING (doc_id)
