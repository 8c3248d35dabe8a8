-- DuckDB statement of the expected result over the county_shares table.
WITH c AS (
  SELECT position, name, white AS value, CASE WHEN white IS NULL THEN NULL ELSE least(greatest(white, 0.0), 100.0) END AS clamped
  FROM county_shares
),
b AS (SELECT min(clamped) AS lo, max(clamped) AS hi FROM c)
SELECT position, name, value, clamped, CASE WHEN clamped IS NULL THEN NULL WHEN b.hi = b.lo THEN 50 ELSE least(100, greatest(1, CAST(ceil((clamped - b.lo) * 100 / (b.hi - b.lo) - 1e-7) AS INTEGER))) END AS class, CAST(NULL AS VARCHAR) AS shade
FROM c CROSS JOIN b
