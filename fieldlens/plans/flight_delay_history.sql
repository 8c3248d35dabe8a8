-- DuckDB statement of the expected result over the flight_records table.
WITH typed AS (
  SELECT record_id, Origin, Dest, UniqueCarrier,
    CASE WHEN regexp_matches(Year, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Year, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Year, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Year,
    CASE WHEN regexp_matches(DayofMonth, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(DayofMonth, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(DayofMonth, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_DayofMonth,
    CASE WHEN regexp_matches(Cancelled, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Cancelled, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Cancelled, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Cancelled,
    CASE WHEN regexp_matches(Month, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Month, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Month, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Month,
    CASE WHEN regexp_matches(DayOfWeek, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(DayOfWeek, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(DayOfWeek, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_DayOfWeek,
    CASE WHEN regexp_matches(CRSDepTime, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(CRSDepTime, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_CRSDepTime,
    CASE WHEN regexp_matches(CRSElapsedTime, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(CRSElapsedTime, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(CRSElapsedTime, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_CRSElapsedTime,
    CASE WHEN regexp_matches(ArrDelay, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(ArrDelay, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(ArrDelay, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_ArrDelay,
    CASE WHEN regexp_matches(Distance, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(Distance, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(Distance, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_Distance,
    CASE WHEN regexp_matches(TaxiOut, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') THEN CASE WHEN regexp_matches(regexp_extract(TaxiOut, '^ *([+-]?[0-9]*)', 1), '[0-9]') THEN TRY_CAST(regexp_extract(TaxiOut, '^ *([+-]?[0-9]*)', 1) AS INTEGER) ELSE 0 END END AS L_TaxiOut
  FROM flight_records
),
clean AS (
  SELECT record_id, Origin, Dest, L_ArrDelay AS delay, TRY_CAST(CASE WHEN L_Year BETWEEN 0 AND 9999 AND L_Month BETWEEN 1 AND 12 AND L_DayofMonth BETWEEN 1 AND 31 THEN printf('%04d-%02d-%02d', L_Year, L_Month, L_DayofMonth) END AS DATE) AS flight_date
  FROM typed
  WHERE L_Cancelled < 1 AND UniqueCarrier IS NOT NULL AND L_Month IS NOT NULL AND L_DayOfWeek IS NOT NULL AND L_CRSDepTime IS NOT NULL AND L_CRSElapsedTime IS NOT NULL AND L_ArrDelay IS NOT NULL AND L_Distance IS NOT NULL AND L_TaxiOut IS NOT NULL
),
daily AS (
  SELECT Origin, Dest, flight_date, count(*) AS n, sum(delay) AS total FROM clean GROUP BY ALL
),
by_origin AS (
  SELECT c.record_id, sum(d.n) AS n, sum(d.total) / sum(d.n) AS mean
  FROM clean c JOIN daily d ON d.Origin = c.Origin AND d.flight_date BETWEEN c.flight_date - 28 AND c.flight_date - 1
  GROUP BY ALL
),
by_route AS (
  SELECT c.record_id, sum(d.n) AS n, sum(d.total) / sum(d.n) AS mean
  FROM clean c JOIN daily d ON d.Origin = c.Origin AND d.Dest = c.Dest
    AND d.flight_date BETWEEN c.flight_date - 28 AND c.flight_date - 1
  GROUP BY ALL
)
SELECT record_id, flight_date, CAST(coalesce(o.n, 0) AS BIGINT) AS origin_flights, o.mean AS origin_mean_delay,
       CAST(coalesce(r.n, 0) AS BIGINT) AS route_flights, r.mean AS route_mean_delay
FROM clean LEFT JOIN by_origin o USING (record_id) LEFT JOIN by_route r USING (record_id)
