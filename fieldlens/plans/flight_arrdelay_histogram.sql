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
, b AS (SELECT CAST(min(ArrDelay) AS DOUBLE) AS lo, CAST(max(ArrDelay) AS DOUBLE) AS hi FROM clean_rows),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 15
              ELSE least(30, greatest(1, CAST(ceil((ArrDelay - b.lo) * 30 / (b.hi - b.lo) - 1e-7) AS INTEGER))) END AS bin
  FROM clean_rows, b
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 30 AS lower, b.lo + bins.bin * (b.hi - b.lo) / 30 AS upper,
       CAST(count(binned.bin) AS BIGINT) AS count
FROM bins CROSS JOIN b LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, b.lo, b.hi
