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
spans AS (
  SELECT iso_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date, max(date) AS last_date
  FROM reduced GROUP BY iso_code
)
SELECT s.iso_code, e.continent, e.location, s.date,
       coalesce(last_value(r.total_cases_per_million IGNORE NULLS) OVER so_far, 0.0) AS total_cases_per_million,
       coalesce(last_value(r.total_deaths_per_million IGNORE NULLS) OVER so_far, 0.0) AS total_deaths_per_million,
       coalesce(r.new_cases_smoothed_per_million, 0.0) AS new_cases_smoothed_per_million,
       coalesce(r.new_deaths_smoothed_per_million, 0.0) AS new_deaths_smoothed_per_million,
       coalesce(r.reproduction_rate, 0.0) AS reproduction_rate,
       coalesce(last_value(r.people_fully_vaccinated_per_hundred IGNORE NULLS) OVER so_far, 0.0) AS people_fully_vaccinated_per_hundred,
       coalesce(last_value(r.total_boosters_per_hundred IGNORE NULLS) OVER so_far, 0.0) AS total_boosters_per_hundred,
       r.iso_code IS NOT NULL AS has_row
FROM spans s
LEFT JOIN reduced r ON r.iso_code = s.iso_code AND r.date = s.date
JOIN reduced e ON e.iso_code = s.iso_code AND e.date = s.last_date
WINDOW so_far AS (PARTITION BY s.iso_code ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
