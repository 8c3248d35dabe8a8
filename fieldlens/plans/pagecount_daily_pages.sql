-- DuckDB statement of the expected result over the pagecount_lines table.
WITH split AS (
  SELECT dump_file, dump_hour, line, string_split(rtrim(line, ' '), ' ') AS f
  FROM (SELECT DISTINCT dump_file, dump_hour, line FROM pagecount_lines)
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
),
daily AS (
  SELECT CAST(dump_hour AS DATE) AS day, project_name, page_title,
         CAST(sum(num_requests) AS BIGINT) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes,
         [CAST(x AS BIGINT) FOR x IN [coalesce(sum(num_requests) FILTER (hour(dump_hour) = 0), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 1), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 2), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 3), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 4), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 5), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 6), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 7), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 8), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 9), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 10), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 11), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 12), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 13), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 14), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 15), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 16), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 17), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 18), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 19), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 20), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 21), 0),
           coalesce(sum(num_requests) FILTER (hour(dump_hour) = 22), 0), coalesce(sum(num_requests) FILTER (hour(dump_hour) = 23), 0)]] AS hourly
  FROM parsed GROUP BY ALL
)
SELECT day, project_name, page_title, requests, bytes, hourly FROM daily
