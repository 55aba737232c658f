-- Post times parsed as UTC timestamps; anything else is null.
SELECT doc_id, time_date, try_strptime(replace(substr(time_date, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS time_ts FROM post_archive
