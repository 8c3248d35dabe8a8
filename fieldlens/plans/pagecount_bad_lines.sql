-- DuckDB statement of the expected result over the pagecount_lines table.
WITH split AS (
  SELECT dump_file, dump_hour, arrived_at, line, string_split(rtrim(line, ' '), ' ') AS f
  FROM pagecount_lines
),
classified AS (
  SELECT *, f[1] AS project_name, f[2] AS page_title,
         TRY_CAST(f[3] AS BIGINT) AS num_requests, TRY_CAST(f[4] AS BIGINT) AS content_size,
         CASE WHEN len(f) < 4 THEN 'too_few_fields'
              WHEN NOT (regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
                        AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
                THEN 'bad_number' END AS problem
  FROM split
),
parsed AS (
  SELECT dump_file, dump_hour, project_name, page_title, num_requests, content_size
  FROM classified WHERE problem IS NULL
)
SELECT dump_file, arrived_at, line, problem AS reason FROM classified WHERE problem IS NOT NULL
