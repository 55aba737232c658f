-- Clean tokens without stop words, order and repeats kept.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
t AS (SELECT doc_id, list_filter(list_filter(string_split(lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))), ' '), lambda x: x <> ''), lambda x: NOT list_contains(sw.words, x)) AS tokens FROM post_archive, sw)
SELECT doc_id, array_to_string(tokens, ' ') AS clean_text, tokens FROM t
