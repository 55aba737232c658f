-- The cleaning rules applied to every post, and the resulting tokens.
SELECT doc_id, clean_text, list_filter(string_split(clean_text, ' '), lambda x: x <> '') AS tokens
FROM (SELECT doc_id, lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(post, '(?i)\b(?:https?://|www\.)\S+', '', 'g'), '@\w+', '', 'g'), '(^|\s)(?:RT|FAV)\b', '\1', 'g'), '[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]', '', 'g'), '[:;=]-?(?:[()]+|[DPO]\b)', '', 'g'), '(^|\s)-?\d+(?:[.,]\d+)*\b', '\1', 'g'), '[!-/:-@\[-`{-~]', '', 'g'), '([a-z\d])([A-Z])', '\1 \2', 'g'), '([A-Z]+)([A-Z][a-z])', '\1 \2', 'g'), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g'))) AS clean_text FROM post_archive)
