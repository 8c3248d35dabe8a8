-- DuckDB statement of the expected result over the country_days and map_features tables.
WITH dated AS (
  SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date AS DATE) END AS day
  FROM country_days 
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY iso_code, day
    ORDER BY release_ts DESC, total_cases_per_million DESC NULLS LAST, total_deaths_per_million DESC NULLS LAST, new_cases_smoothed_per_million DESC NULLS LAST, new_deaths_smoothed_per_million DESC NULLS LAST, reproduction_rate DESC NULLS LAST, people_fully_vaccinated_per_hundred DESC NULLS LAST, total_boosters_per_hundred DESC NULLS LAST, continent DESC NULLS LAST, location DESC NULLS LAST) AS rn
  FROM dated WHERE day IS NOT NULL
),
reduced AS (
  SELECT iso_code, continent, location, day AS date, total_cases_per_million, total_deaths_per_million, new_cases_smoothed_per_million, new_deaths_smoothed_per_million, reproduction_rate, people_fully_vaccinated_per_hundred, total_boosters_per_hundred FROM ranked WHERE rn = 1
),
prepared AS (SELECT iso_code, continent, location, date, coalesce(total_cases_per_million, 0.0) AS total_cases_per_million, coalesce(total_deaths_per_million, 0.0) AS total_deaths_per_million, coalesce(new_cases_smoothed_per_million, 0.0) AS new_cases_smoothed_per_million, coalesce(new_deaths_smoothed_per_million, 0.0) AS new_deaths_smoothed_per_million, coalesce(reproduction_rate, 0.0) AS reproduction_rate, coalesce(people_fully_vaccinated_per_hundred, 0.0) AS people_fully_vaccinated_per_hundred, coalesce(total_boosters_per_hundred, 0.0) AS total_boosters_per_hundred FROM reduced)
, chosen AS (
  SELECT location FROM prepared GROUP BY location ORDER BY count(*) DESC, location LIMIT 2
)
SELECT iso_code, location, date, new_cases_smoothed_per_million AS value
FROM prepared WHERE location IN (SELECT location FROM chosen)
