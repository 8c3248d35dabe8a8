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
  SELECT CAST(dump_hour AS DATE) AS day, project_name, page_title, CAST(sum(num_requests) AS BIGINT) AS requests
  FROM parsed GROUP BY ALL
),
gains AS (
  SELECT d.day, d.project_name, d.page_title, d.requests, coalesce(p.requests, 0) AS previous_requests,
         d.requests - coalesce(p.requests, 0) AS gain
  FROM daily d
  LEFT JOIN daily p ON p.day = d.day - 1 AND p.project_name = d.project_name AND p.page_title = d.page_title
  WHERE d.day - 1 IN (SELECT day FROM daily)
)
SELECT day, project_name, rank, page_title, requests, previous_requests, gain FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, project_name ORDER BY gain DESC, page_title) AS INTEGER) AS rank
  FROM gains WHERE gain > 0
) WHERE rank <= 10
