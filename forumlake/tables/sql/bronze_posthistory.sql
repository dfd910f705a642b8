SELECT * EXCLUDE (shown_time)
    REPLACE (decode(revision_guid) AS revision_guid, strftime(shown_time, '%Y-%m-%d %H:%M:%S') AS creation_date)
FROM history
