-- DuckDB statement of the expected result over the pagecount_lines table.
SELECT dump_file, line, min(dump_hour) AS dump_hour, min(arrived_at) AS arrived_at, CAST(count(*) AS BIGINT) AS copies
FROM pagecount_lines GROUP BY dump_file, line
