-- DuckDB statement of the expected result over the county_shares table.
WITH long AS (
  SELECT position, measure, value FROM county_shares
  UNPIVOT INCLUDE NULLS (value FOR measure IN (white, black, hispanic, asian))
),
c AS (SELECT position, measure, value, CASE WHEN value IS NULL THEN NULL ELSE least(greatest(value, 0.0), 100.0) END AS clamped FROM long),
b AS (SELECT measure, min(clamped) AS lo, max(clamped) AS hi FROM c GROUP BY measure)
SELECT c.position, c.measure, c.value, c.clamped, CASE WHEN c.clamped IS NULL THEN NULL WHEN b.hi = b.lo THEN 50 ELSE least(100, greatest(1, CAST(ceil((c.clamped - b.lo) * 100 / (b.hi - b.lo) - 1e-7) AS INTEGER))) END AS class
FROM c JOIN b ON c.measure = b.measure
