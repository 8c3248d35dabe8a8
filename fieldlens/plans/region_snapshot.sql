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
, bounds AS (
  SELECT min(date) AS first_day, max(date) AS last_day,
         DATE '1970-01-01' + CAST(floor(quantile_cont(date_diff('day', DATE '1970-01-01', date), 0.5)) AS INTEGER) AS median_day
  FROM prepared
),
regions AS (
  SELECT feature_id, properties['iso-a3'] AS iso_a3, properties['name'] AS name, properties['continent'] AS continent
  FROM map_features
),
joined AS (
  SELECT r.feature_id, r.iso_a3, r.name, p.new_cases_smoothed_per_million AS value
  FROM regions r LEFT JOIN prepared p
    ON r.iso_a3 <> '-99' AND r.iso_a3 = p.iso_code AND p.date = (SELECT median_day FROM bounds)
),
scale AS (SELECT min(value) AS lo, max(value) AS hi FROM joined WHERE value > 0),
pos AS (
  SELECT j.*, CASE WHEN value IS NULL OR value <= 0 THEN NULL
                   WHEN s.hi = s.lo THEN 0.5
                   ELSE (log10(value) - log10(s.lo)) / (log10(s.hi) - log10(s.lo)) END AS position
  FROM joined j CROSS JOIN scale s
)
SELECT feature_id, iso_a3, name, value, position, CAST(floor(position * 9) AS INTEGER) AS stop FROM pos
