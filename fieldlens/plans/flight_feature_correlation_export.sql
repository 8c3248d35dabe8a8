-- DuckDB statement of the expected result over the flight_records table.
WITH typed AS (
  SELECT record_id, source_file, UniqueCarrier, CRSDepTime AS crs_dep_text,
    (coalesce(Year = 'Year', false) AND coalesce(Month = 'Month', false) AND coalesce(DayofMonth = 'DayofMonth', false) AND coalesce(DayOfWeek = 'DayOfWeek', false) AND coalesce(DepTime = 'DepTime', false) AND coalesce(CRSDepTime = 'CRSDepTime', false) AND coalesce(ArrTime = 'ArrTime', false) AND coalesce(CRSArrTime = 'CRSArrTime', false) AND coalesce(UniqueCarrier = 'UniqueCarrier', false) AND coalesce(FlightNum = 'FlightNum', false) AND coalesce(TailNum = 'TailNum', false) AND coalesce(ActualElapsedTime = 'ActualElapsedTime', false) AND coalesce(CRSElapsedTime = 'CRSElapsedTime', false) AND coalesce(AirTime = 'AirTime', false) AND coalesce(ArrDelay = 'ArrDelay', false) AND coalesce(DepDelay = 'DepDelay', false) AND coalesce(Origin = 'Origin', false) AND coalesce(Dest = 'Dest', false) AND coalesce(Distance = 'Distance', false) AND coalesce(TaxiIn = 'TaxiIn', false) AND coalesce(TaxiOut = 'TaxiOut', false) AND coalesce(Cancelled = 'Cancelled', false) AND coalesce(CancellationCode = 'CancellationCode', false) AND coalesce(Diverted = 'Diverted', false) AND coalesce(CarrierDelay = 'CarrierDelay', false) AND coalesce(WeatherDelay = 'WeatherDelay', false) AND coalesce(NASDelay = 'NASDelay', false) AND coalesce(SecurityDelay = 'SecurityDelay', false) AND coalesce(LateAircraftDelay = 'LateAircraftDelay', false)) AS is_header,
    CASE WHEN regexp_matches(Month, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Month, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Month, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Month,
    CASE WHEN regexp_matches(DayOfWeek, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(DayOfWeek, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(DayOfWeek, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_DayOfWeek,
    CASE WHEN regexp_matches(CRSElapsedTime, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(CRSElapsedTime, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(CRSElapsedTime, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_CRSElapsedTime,
    CASE WHEN regexp_matches(ArrDelay, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(ArrDelay, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(ArrDelay, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_ArrDelay,
    CASE WHEN regexp_matches(Distance, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Distance, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Distance, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Distance,
    CASE WHEN regexp_matches(TaxiOut, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(TaxiOut, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(TaxiOut, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_TaxiOut,
    CASE WHEN regexp_matches(Cancelled, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Cancelled, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Cancelled, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Cancelled,
    CASE WHEN regexp_matches(CRSDepTime, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_CRSDepTime
  FROM flight_records
),
clean AS (
  SELECT record_id, L_Month AS Month, L_DayOfWeek AS DayOfWeek, CAST(((L_CRSDepTime // 100) * 60 + L_CRSDepTime % 100 + 30) // 60 % 24 AS DOUBLE) AS CRSDepTime,
         UniqueCarrier, L_CRSElapsedTime AS CRSElapsedTime, L_ArrDelay AS ArrDelay,
         L_Distance AS Distance, L_TaxiOut AS TaxiOut
  FROM typed
  WHERE L_Cancelled < 1
),
clean_rows AS (SELECT * FROM clean WHERE Month IS NOT NULL AND DayOfWeek IS NOT NULL AND CRSDepTime IS NOT NULL AND UniqueCarrier IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL AND Distance IS NOT NULL AND TaxiOut IS NOT NULL)
, idx AS (
  SELECT UniqueCarrier AS carrier, CAST(count(*) AS BIGINT) AS flights,
         CAST(row_number() OVER (ORDER BY count(*) DESC, UniqueCarrier) - 1 AS DOUBLE) AS carrier_index
  FROM clean_rows GROUP BY UniqueCarrier
)
, feat AS (
  SELECT c.*, i.carrier_index FROM clean_rows c JOIN idx i ON c.UniqueCarrier = i.carrier
)
SELECT 'Month' AS feature_a, 'Month' AS feature_b, CAST(max(1.0) AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Month' AS feature_a, 'DayOfWeek' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Month AS DOUBLE)) = 0 OR stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Month AS DOUBLE), CAST(DayOfWeek AS DOUBLE)) / (stddev_pop(CAST(Month AS DOUBLE)) * stddev_pop(CAST(DayOfWeek AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Month' AS feature_a, 'CRSDepTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Month AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Month AS DOUBLE), CAST(CRSDepTime AS DOUBLE)) / (stddev_pop(CAST(Month AS DOUBLE)) * stddev_pop(CAST(CRSDepTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Month' AS feature_a, 'CRSElapsedTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Month AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Month AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE)) / (stddev_pop(CAST(Month AS DOUBLE)) * stddev_pop(CAST(CRSElapsedTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Month' AS feature_a, 'Distance' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Month AS DOUBLE)) = 0 OR stddev_pop(CAST(Distance AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Month AS DOUBLE), CAST(Distance AS DOUBLE)) / (stddev_pop(CAST(Month AS DOUBLE)) * stddev_pop(CAST(Distance AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Month' AS feature_a, 'TaxiOut' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Month AS DOUBLE)) = 0 OR stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Month AS DOUBLE), CAST(TaxiOut AS DOUBLE)) / (stddev_pop(CAST(Month AS DOUBLE)) * stddev_pop(CAST(TaxiOut AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Month' AS feature_a, 'UniqueCarrier' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Month AS DOUBLE)) = 0 OR stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Month AS DOUBLE), CAST(carrier_index AS DOUBLE)) / (stddev_pop(CAST(Month AS DOUBLE)) * stddev_pop(CAST(carrier_index AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'DayOfWeek' AS feature_a, 'Month' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 OR stddev_pop(CAST(Month AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(DayOfWeek AS DOUBLE), CAST(Month AS DOUBLE)) / (stddev_pop(CAST(DayOfWeek AS DOUBLE)) * stddev_pop(CAST(Month AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'DayOfWeek' AS feature_a, 'DayOfWeek' AS feature_b, CAST(max(1.0) AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'DayOfWeek' AS feature_a, 'CRSDepTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(DayOfWeek AS DOUBLE), CAST(CRSDepTime AS DOUBLE)) / (stddev_pop(CAST(DayOfWeek AS DOUBLE)) * stddev_pop(CAST(CRSDepTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'DayOfWeek' AS feature_a, 'CRSElapsedTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(DayOfWeek AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE)) / (stddev_pop(CAST(DayOfWeek AS DOUBLE)) * stddev_pop(CAST(CRSElapsedTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'DayOfWeek' AS feature_a, 'Distance' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 OR stddev_pop(CAST(Distance AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(DayOfWeek AS DOUBLE), CAST(Distance AS DOUBLE)) / (stddev_pop(CAST(DayOfWeek AS DOUBLE)) * stddev_pop(CAST(Distance AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'DayOfWeek' AS feature_a, 'TaxiOut' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 OR stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(DayOfWeek AS DOUBLE), CAST(TaxiOut AS DOUBLE)) / (stddev_pop(CAST(DayOfWeek AS DOUBLE)) * stddev_pop(CAST(TaxiOut AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'DayOfWeek' AS feature_a, 'UniqueCarrier' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 OR stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(DayOfWeek AS DOUBLE), CAST(carrier_index AS DOUBLE)) / (stddev_pop(CAST(DayOfWeek AS DOUBLE)) * stddev_pop(CAST(carrier_index AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSDepTime' AS feature_a, 'Month' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 OR stddev_pop(CAST(Month AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSDepTime AS DOUBLE), CAST(Month AS DOUBLE)) / (stddev_pop(CAST(CRSDepTime AS DOUBLE)) * stddev_pop(CAST(Month AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSDepTime' AS feature_a, 'DayOfWeek' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 OR stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSDepTime AS DOUBLE), CAST(DayOfWeek AS DOUBLE)) / (stddev_pop(CAST(CRSDepTime AS DOUBLE)) * stddev_pop(CAST(DayOfWeek AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSDepTime' AS feature_a, 'CRSDepTime' AS feature_b, CAST(max(1.0) AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSDepTime' AS feature_a, 'CRSElapsedTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSDepTime AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE)) / (stddev_pop(CAST(CRSDepTime AS DOUBLE)) * stddev_pop(CAST(CRSElapsedTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSDepTime' AS feature_a, 'Distance' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 OR stddev_pop(CAST(Distance AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSDepTime AS DOUBLE), CAST(Distance AS DOUBLE)) / (stddev_pop(CAST(CRSDepTime AS DOUBLE)) * stddev_pop(CAST(Distance AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSDepTime' AS feature_a, 'TaxiOut' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 OR stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSDepTime AS DOUBLE), CAST(TaxiOut AS DOUBLE)) / (stddev_pop(CAST(CRSDepTime AS DOUBLE)) * stddev_pop(CAST(TaxiOut AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSDepTime' AS feature_a, 'UniqueCarrier' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 OR stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSDepTime AS DOUBLE), CAST(carrier_index AS DOUBLE)) / (stddev_pop(CAST(CRSDepTime AS DOUBLE)) * stddev_pop(CAST(carrier_index AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSElapsedTime' AS feature_a, 'Month' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 OR stddev_pop(CAST(Month AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSElapsedTime AS DOUBLE), CAST(Month AS DOUBLE)) / (stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) * stddev_pop(CAST(Month AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSElapsedTime' AS feature_a, 'DayOfWeek' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 OR stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSElapsedTime AS DOUBLE), CAST(DayOfWeek AS DOUBLE)) / (stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) * stddev_pop(CAST(DayOfWeek AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSElapsedTime' AS feature_a, 'CRSDepTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSElapsedTime AS DOUBLE), CAST(CRSDepTime AS DOUBLE)) / (stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) * stddev_pop(CAST(CRSDepTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSElapsedTime' AS feature_a, 'CRSElapsedTime' AS feature_b, CAST(max(1.0) AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSElapsedTime' AS feature_a, 'Distance' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 OR stddev_pop(CAST(Distance AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSElapsedTime AS DOUBLE), CAST(Distance AS DOUBLE)) / (stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) * stddev_pop(CAST(Distance AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSElapsedTime' AS feature_a, 'TaxiOut' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 OR stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSElapsedTime AS DOUBLE), CAST(TaxiOut AS DOUBLE)) / (stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) * stddev_pop(CAST(TaxiOut AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'CRSElapsedTime' AS feature_a, 'UniqueCarrier' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 OR stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(CRSElapsedTime AS DOUBLE), CAST(carrier_index AS DOUBLE)) / (stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) * stddev_pop(CAST(carrier_index AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Distance' AS feature_a, 'Month' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Distance AS DOUBLE)) = 0 OR stddev_pop(CAST(Month AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Distance AS DOUBLE), CAST(Month AS DOUBLE)) / (stddev_pop(CAST(Distance AS DOUBLE)) * stddev_pop(CAST(Month AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Distance' AS feature_a, 'DayOfWeek' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Distance AS DOUBLE)) = 0 OR stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Distance AS DOUBLE), CAST(DayOfWeek AS DOUBLE)) / (stddev_pop(CAST(Distance AS DOUBLE)) * stddev_pop(CAST(DayOfWeek AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Distance' AS feature_a, 'CRSDepTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Distance AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Distance AS DOUBLE), CAST(CRSDepTime AS DOUBLE)) / (stddev_pop(CAST(Distance AS DOUBLE)) * stddev_pop(CAST(CRSDepTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Distance' AS feature_a, 'CRSElapsedTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Distance AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Distance AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE)) / (stddev_pop(CAST(Distance AS DOUBLE)) * stddev_pop(CAST(CRSElapsedTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Distance' AS feature_a, 'Distance' AS feature_b, CAST(max(1.0) AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Distance' AS feature_a, 'TaxiOut' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Distance AS DOUBLE)) = 0 OR stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Distance AS DOUBLE), CAST(TaxiOut AS DOUBLE)) / (stddev_pop(CAST(Distance AS DOUBLE)) * stddev_pop(CAST(TaxiOut AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'Distance' AS feature_a, 'UniqueCarrier' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(Distance AS DOUBLE)) = 0 OR stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(Distance AS DOUBLE), CAST(carrier_index AS DOUBLE)) / (stddev_pop(CAST(Distance AS DOUBLE)) * stddev_pop(CAST(carrier_index AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'TaxiOut' AS feature_a, 'Month' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 OR stddev_pop(CAST(Month AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(TaxiOut AS DOUBLE), CAST(Month AS DOUBLE)) / (stddev_pop(CAST(TaxiOut AS DOUBLE)) * stddev_pop(CAST(Month AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'TaxiOut' AS feature_a, 'DayOfWeek' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 OR stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(TaxiOut AS DOUBLE), CAST(DayOfWeek AS DOUBLE)) / (stddev_pop(CAST(TaxiOut AS DOUBLE)) * stddev_pop(CAST(DayOfWeek AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'TaxiOut' AS feature_a, 'CRSDepTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(TaxiOut AS DOUBLE), CAST(CRSDepTime AS DOUBLE)) / (stddev_pop(CAST(TaxiOut AS DOUBLE)) * stddev_pop(CAST(CRSDepTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'TaxiOut' AS feature_a, 'CRSElapsedTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(TaxiOut AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE)) / (stddev_pop(CAST(TaxiOut AS DOUBLE)) * stddev_pop(CAST(CRSElapsedTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'TaxiOut' AS feature_a, 'Distance' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 OR stddev_pop(CAST(Distance AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(TaxiOut AS DOUBLE), CAST(Distance AS DOUBLE)) / (stddev_pop(CAST(TaxiOut AS DOUBLE)) * stddev_pop(CAST(Distance AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'TaxiOut' AS feature_a, 'TaxiOut' AS feature_b, CAST(max(1.0) AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'TaxiOut' AS feature_a, 'UniqueCarrier' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 OR stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(TaxiOut AS DOUBLE), CAST(carrier_index AS DOUBLE)) / (stddev_pop(CAST(TaxiOut AS DOUBLE)) * stddev_pop(CAST(carrier_index AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'UniqueCarrier' AS feature_a, 'Month' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 OR stddev_pop(CAST(Month AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(carrier_index AS DOUBLE), CAST(Month AS DOUBLE)) / (stddev_pop(CAST(carrier_index AS DOUBLE)) * stddev_pop(CAST(Month AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'UniqueCarrier' AS feature_a, 'DayOfWeek' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 OR stddev_pop(CAST(DayOfWeek AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(carrier_index AS DOUBLE), CAST(DayOfWeek AS DOUBLE)) / (stddev_pop(CAST(carrier_index AS DOUBLE)) * stddev_pop(CAST(DayOfWeek AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'UniqueCarrier' AS feature_a, 'CRSDepTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSDepTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(carrier_index AS DOUBLE), CAST(CRSDepTime AS DOUBLE)) / (stddev_pop(CAST(carrier_index AS DOUBLE)) * stddev_pop(CAST(CRSDepTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'UniqueCarrier' AS feature_a, 'CRSElapsedTime' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 OR stddev_pop(CAST(CRSElapsedTime AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(carrier_index AS DOUBLE), CAST(CRSElapsedTime AS DOUBLE)) / (stddev_pop(CAST(carrier_index AS DOUBLE)) * stddev_pop(CAST(CRSElapsedTime AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'UniqueCarrier' AS feature_a, 'Distance' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 OR stddev_pop(CAST(Distance AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(carrier_index AS DOUBLE), CAST(Distance AS DOUBLE)) / (stddev_pop(CAST(carrier_index AS DOUBLE)) * stddev_pop(CAST(Distance AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'UniqueCarrier' AS feature_a, 'TaxiOut' AS feature_b, CAST(CASE WHEN stddev_pop(CAST(carrier_index AS DOUBLE)) = 0 OR stddev_pop(CAST(TaxiOut AS DOUBLE)) = 0 THEN NULL ELSE least(1.0, greatest(-1.0, covar_pop(CAST(carrier_index AS DOUBLE), CAST(TaxiOut AS DOUBLE)) / (stddev_pop(CAST(carrier_index AS DOUBLE)) * stddev_pop(CAST(TaxiOut AS DOUBLE))))) END AS DOUBLE) AS corr FROM feat
UNION ALL
SELECT 'UniqueCarrier' AS feature_a, 'UniqueCarrier' AS feature_b, CAST(max(1.0) AS DOUBLE) AS corr FROM feat
