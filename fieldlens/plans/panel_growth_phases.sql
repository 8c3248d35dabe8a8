-- DuckDB statement of the expected result over the country_days table.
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
days AS (
  SELECT iso_code, date, reproduction_rate AS rate,
         row_number() OVER (PARTITION BY iso_code ORDER BY date)
         - row_number() OVER (PARTITION BY iso_code, reproduction_rate > 1 ORDER BY date) AS phase
  FROM reduced WHERE reproduction_rate IS NOT NULL
),
names AS (SELECT DISTINCT ON (iso_code) iso_code, location FROM reduced ORDER BY iso_code, date DESC)
SELECT iso_code, location, min(date) AS first_day, max(date) AS last_day, count(*) AS reported_days, max(rate) AS highest_rate
FROM days JOIN names USING (iso_code) WHERE rate > 1 GROUP BY iso_code, location, phase
