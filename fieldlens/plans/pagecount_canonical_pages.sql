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
logged AS (
  SELECT project_name, page_title, sum(num_requests) AS requests, sum(content_size) AS bytes FROM parsed GROUP BY ALL
),
decoded AS (
  SELECT *, unhex(list_aggregate(list_transform(regexp_extract_all(page_title, '%[0-9A-Fa-f]{2}|%|[^%]+'),
              lambda p: CASE WHEN p[1] = '%' AND length(p) = 3 THEN p[2:] ELSE hex(p) END), 'string_agg', '')) AS raw
  FROM logged
),
titles AS (
  SELECT * EXCLUDE (page_title), replace(coalesce(TRY(decode(raw)), page_title), ' ', '_') AS page_title FROM decoded
)
SELECT project_name, page_title, count(*) AS spellings, CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM titles GROUP BY ALL
