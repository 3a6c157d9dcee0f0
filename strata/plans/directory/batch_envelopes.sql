-- One envelope per landed file: type, record count as ttl, version 1.0 and the
-- load day's midnight UTC in epoch seconds.
SELECT source_file,
       'breweries' AS type,
       count(*) AS ttl,
       CAST(1.0 AS DOUBLE) AS version,
       CAST(date_diff('day', DATE '1970-01-01', CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END) AS DOUBLE) * 86400 AS last_updated
FROM brewery_pages
GROUP BY source_file
