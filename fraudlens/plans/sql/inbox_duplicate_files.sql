-- Every delivery with the path of the earliest delivery of identical content under another name.
WITH d AS (
  SELECT file_path, arrived_at, count(*) AS line_count,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM inbox_lines GROUP BY file_path, arrived_at
), f AS (
  SELECT *, first_value(file_path) OVER (PARTITION BY line_count, content ORDER BY arrived_at, file_path
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_path
  FROM d
)
SELECT file_path, arrived_at, line_count,
       CASE WHEN first_path <> file_path THEN first_path END AS copy_of
FROM f
