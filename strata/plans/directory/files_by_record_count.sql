-- Per load day and record count: the number of landed files holding that many records.
WITH files AS (
  SELECT source_file, count(*) AS rows_in_file FROM brewery_pages GROUP BY source_file
)
SELECT CASE WHEN regexp_matches(source_file, '^[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN TRY_CAST(substr(source_file, 1, 10) AS DATE) END AS load_date, rows_in_file, count(*) AS files
FROM files
GROUP BY 1, 2
