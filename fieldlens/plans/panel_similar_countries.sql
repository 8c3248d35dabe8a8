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
known AS (
  SELECT iso_code, date, new_cases_smoothed_per_million AS x FROM reduced
  WHERE x IS NOT NULL AND iso_code IN (SELECT iso_code FROM reduced WHERE continent IS NOT NULL)
),
pairs AS (
  SELECT a.iso_code, b.iso_code AS similar_iso_code, corr(a.x, b.x) AS similarity, count(*) AS shared_days
  FROM known a JOIN known b ON a.date = b.date AND a.iso_code < b.iso_code
  GROUP BY ALL HAVING count(*) >= 30 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
),
both_ways AS (
  SELECT * FROM pairs UNION ALL SELECT similar_iso_code, iso_code, similarity, shared_days FROM pairs
),
ordered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY iso_code ORDER BY round(similarity, 9) DESC, similar_iso_code) AS INTEGER) AS rank
  FROM both_ways
)
SELECT iso_code, rank, similar_iso_code, similarity, shared_days FROM ordered WHERE rank <= 5
