-- DuckDB statement of the expected result over the county_shapes and county_shares tables.
WITH c AS (
  SELECT position, name, white AS value, CASE WHEN white IS NULL THEN NULL ELSE least(greatest(white, 0.0), 100.0) END AS clamped
  FROM county_shares
),
b AS (SELECT min(clamped) AS lo, max(clamped) AS hi FROM c),
classed AS (
  SELECT position, value, CASE WHEN clamped IS NULL THEN NULL WHEN b.hi = b.lo THEN 50
    ELSE least(100, greatest(1, CAST(ceil((clamped - b.lo) * 100 / (b.hi - b.lo) - 1e-7) AS INTEGER))) END AS class
  FROM c CROSS JOIN b
)
SELECT s.position, s.name, value, class,
       CASE WHEN class IS NOT NULL THEN printf('#%02X%02X%02X', 255 - CAST(ceil(255 * (class - 1) / 99) AS INTEGER),
         255 - CAST(ceil(155 * (class - 1) / 99) AS INTEGER), 255 - CAST(ceil(255 * (class - 1) / 99) AS INTEGER)) END AS shade,
       s.outline
FROM county_shapes s LEFT JOIN classed USING (position)
