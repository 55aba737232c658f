-- Posts whose author is not on the seen list; null authors stay.
SELECT doc_id, usertag FROM post_archive p
WHERE p.usertag IS NULL OR NOT EXISTS (SELECT 1 FROM seen_authors s WHERE s.usertag = p.usertag)
