-- DuckDB statement of the expected result over the pagecount_lines table.
SELECT dump_file, min(dump_hour) AS dump_hour, CAST(count(*) AS BIGINT) AS rows,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       epoch_us(min(arrived_at) - (min(dump_hour) + INTERVAL 1 HOUR)) / 3.6e9 AS delay_hours
FROM pagecount_lines GROUP BY dump_file
