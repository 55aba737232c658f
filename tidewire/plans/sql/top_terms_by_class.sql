-- Top 20 normalised terms per hashtag class, counted on the tag-free copy of tagged posts.
WITH d AS (
  SELECT doc_id, post, usertag, time_date, label, saved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY post, usertag, time_date, label ORDER BY saved_at, doc_id) AS rn
    FROM post_archive
  ) WHERE rn = 1
), h AS (SELECT doc_id, unnest(list_distinct(list_transform(regexp_extract_all(post, '#[A-Za-z0-9_]+'), lambda x: lower(x)))) AS tag FROM d),
m AS (SELECT h.doc_id, count(*) AS n_tags, count(DISTINCT lt.label) AS n_labels, min(lt.label) AS lab
      FROM h JOIN label_tags lt ON lt.tag = h.tag GROUP BY h.doc_id),
tl AS (SELECT list(tag) AS tags FROM label_tags),
sw AS (SELECT list(word) AS words FROM stop_words),
tagged AS (SELECT d.doc_id, d.post, m.lab AS weak_label FROM d JOIN m USING (doc_id) WHERE d.post IS NOT NULL AND m.n_labels = 1),
stripped AS (
  SELECT weak_label,
         array_to_string(list_filter(regexp_split_to_array(post, '[\t-\r\x1c-\x20\x85\p{Z}]+'), lambda x: x <> '' AND NOT list_contains(tl.tags, lower(x))), ' ') AS post
  FROM tagged, tl
),
u AS (SELECT weak_label, unnest(list_filter(list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> ''), lambda x: NOT list_contains(sw.words, x))) AS term FROM stripped, sw),
c AS (SELECT weak_label, term, count(*) AS count FROM u GROUP BY weak_label, term)
SELECT weak_label, CAST(rank AS INTEGER) AS rank, term, CAST(count AS BIGINT) AS count FROM (
  SELECT weak_label, term, count, row_number() OVER (PARTITION BY weak_label ORDER BY count DESC, term) AS rank FROM c
) WHERE rank <= 20
