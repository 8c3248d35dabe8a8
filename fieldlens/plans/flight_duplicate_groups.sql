-- DuckDB statement of the expected result over the flight_records table.
SELECT min(record_id) AS first_record_id, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(record_id)) AS record_ids
FROM flight_records
WHERE NOT (coalesce(Year = 'Year', false) AND coalesce(Month = 'Month', false) AND coalesce(DayofMonth = 'DayofMonth', false) AND coalesce(DayOfWeek = 'DayOfWeek', false) AND coalesce(DepTime = 'DepTime', false) AND coalesce(CRSDepTime = 'CRSDepTime', false) AND coalesce(ArrTime = 'ArrTime', false) AND coalesce(CRSArrTime = 'CRSArrTime', false) AND coalesce(UniqueCarrier = 'UniqueCarrier', false) AND coalesce(FlightNum = 'FlightNum', false) AND coalesce(TailNum = 'TailNum', false) AND coalesce(ActualElapsedTime = 'ActualElapsedTime', false) AND coalesce(CRSElapsedTime = 'CRSElapsedTime', false) AND coalesce(AirTime = 'AirTime', false) AND coalesce(ArrDelay = 'ArrDelay', false) AND coalesce(DepDelay = 'DepDelay', false) AND coalesce(Origin = 'Origin', false) AND coalesce(Dest = 'Dest', false) AND coalesce(Distance = 'Distance', false) AND coalesce(TaxiIn = 'TaxiIn', false) AND coalesce(TaxiOut = 'TaxiOut', false) AND coalesce(Cancelled = 'Cancelled', false) AND coalesce(CancellationCode = 'CancellationCode', false) AND coalesce(Diverted = 'Diverted', false) AND coalesce(CarrierDelay = 'CarrierDelay', false) AND coalesce(WeatherDelay = 'WeatherDelay', false) AND coalesce(NASDelay = 'NASDelay', false) AND coalesce(SecurityDelay = 'SecurityDelay', false) AND coalesce(LateAircraftDelay = 'LateAircraftDelay', false))
GROUP BY Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
HAVING count(*) >= 2
