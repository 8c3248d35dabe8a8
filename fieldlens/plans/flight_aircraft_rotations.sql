-- DuckDB statement of the expected result over the flight_records table.
WITH once AS (
  SELECT min(record_id) AS record_id, Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
  FROM flight_records
  WHERE NOT (coalesce(Year = 'Year', false) AND coalesce(Month = 'Month', false) AND coalesce(DayofMonth = 'DayofMonth', false) AND coalesce(DayOfWeek = 'DayOfWeek', false) AND coalesce(DepTime = 'DepTime', false) AND coalesce(CRSDepTime = 'CRSDepTime', false) AND coalesce(ArrTime = 'ArrTime', false) AND coalesce(CRSArrTime = 'CRSArrTime', false) AND coalesce(UniqueCarrier = 'UniqueCarrier', false) AND coalesce(FlightNum = 'FlightNum', false) AND coalesce(TailNum = 'TailNum', false) AND coalesce(ActualElapsedTime = 'ActualElapsedTime', false) AND coalesce(CRSElapsedTime = 'CRSElapsedTime', false) AND coalesce(AirTime = 'AirTime', false) AND coalesce(ArrDelay = 'ArrDelay', false) AND coalesce(DepDelay = 'DepDelay', false) AND coalesce(Origin = 'Origin', false) AND coalesce(Dest = 'Dest', false) AND coalesce(Distance = 'Distance', false) AND coalesce(TaxiIn = 'TaxiIn', false) AND coalesce(TaxiOut = 'TaxiOut', false) AND coalesce(Cancelled = 'Cancelled', false) AND coalesce(CancellationCode = 'CancellationCode', false) AND coalesce(Diverted = 'Diverted', false) AND coalesce(CarrierDelay = 'CarrierDelay', false) AND coalesce(WeatherDelay = 'WeatherDelay', false) AND coalesce(NASDelay = 'NASDelay', false) AND coalesce(SecurityDelay = 'SecurityDelay', false) AND coalesce(LateAircraftDelay = 'LateAircraftDelay', false))
  GROUP BY ALL
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(Year, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Year, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Year, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Year,
    CASE WHEN regexp_matches(Month, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Month, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Month, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Month,
    CASE WHEN regexp_matches(DayofMonth, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(DayofMonth, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(DayofMonth, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_DayofMonth,
    CASE WHEN regexp_matches(CRSDepTime, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_CRSDepTime,
    CASE WHEN regexp_matches(Cancelled, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Cancelled, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Cancelled, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Cancelled,
    CASE WHEN regexp_matches(DepDelay, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(DepDelay, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(DepDelay, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_DepDelay,
    CASE WHEN regexp_matches(ArrDelay, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(ArrDelay, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(ArrDelay, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_ArrDelay
  FROM once WHERE TailNum NOT IN ('', 'NA', 'UNKNOW')
),
dated AS (
  SELECT *, TRY_CAST(CASE WHEN L_Year BETWEEN 0 AND 9999 AND L_Month BETWEEN 1 AND 12 AND L_DayofMonth BETWEEN 1 AND 31 THEN printf('%04d-%02d-%02d', L_Year, L_Month, L_DayofMonth) END AS DATE) AS flight_date
  FROM typed WHERE L_Cancelled < 1 AND L_CRSDepTime IS NOT NULL
)
SELECT record_id, TailNum, flight_date, CAST(row_number() OVER day AS INTEGER) AS leg, L_DepDelay AS dep_delay,
       lag(record_id) OVER day AS previous_record_id, lag(L_ArrDelay) OVER day AS previous_arr_delay,
       lag(Dest) OVER day = Origin AS connected
FROM dated WHERE flight_date IS NOT NULL
WINDOW day AS (PARTITION BY TailNum, flight_date ORDER BY L_CRSDepTime, record_id)
