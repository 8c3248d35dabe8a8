-- DuckDB statement of the expected result over the country_days and map_features tables.
SELECT iso_code, location, day AS date, release_ts, days_late FROM (
  SELECT iso_code, location, TRY_CAST(date AS DATE) AS day, release_ts,
         CAST(floor(epoch_us(release_ts - CAST(TRY_CAST(date AS DATE) AS TIMESTAMP)) / 86400000000.0) AS INTEGER) AS days_late
  FROM country_days
  WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(date AS DATE) IS NOT NULL
) WHERE days_late >= 7
