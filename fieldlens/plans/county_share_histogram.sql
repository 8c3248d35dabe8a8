-- DuckDB statement of the expected result over the county_shares table.
WITH vals AS (SELECT CAST(white AS DOUBLE) AS x FROM county_shares WHERE white IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM vals),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 15
              ELSE least(30, greatest(1, CAST(ceil((x - b.lo) * 30 / (b.hi - b.lo) - 1e-7) AS INTEGER))) END AS bin
  FROM vals, b
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 30 AS lower, b.lo + bins.bin * (b.hi - b.lo) / 30 AS upper,
       CAST(count(binned.bin) AS BIGINT) AS count
FROM bins CROSS JOIN b LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, b.lo, b.hi
