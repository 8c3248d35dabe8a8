-- DuckDB statement of the expected result over the country_days and map_features tables.
SELECT iso_code, continent, location, date, total_cases, new_cases, new_cases_smoothed, total_deaths, new_deaths, new_deaths_smoothed, total_cases_per_million, new_cases_per_million, new_cases_smoothed_per_million, total_deaths_per_million, new_deaths_per_million, new_deaths_smoothed_per_million, reproduction_rate, people_fully_vaccinated_per_hundred, total_boosters_per_hundred, stringency_index, population, release_ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY iso_code, date
    ORDER BY release_ts DESC, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST, new_cases_smoothed DESC NULLS LAST, total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST, new_deaths_smoothed DESC NULLS LAST, total_cases_per_million DESC NULLS LAST, new_cases_per_million DESC NULLS LAST, new_cases_smoothed_per_million DESC NULLS LAST, total_deaths_per_million DESC NULLS LAST, new_deaths_per_million DESC NULLS LAST, new_deaths_smoothed_per_million DESC NULLS LAST, reproduction_rate DESC NULLS LAST, people_fully_vaccinated_per_hundred DESC NULLS LAST, total_boosters_per_hundred DESC NULLS LAST, stringency_index DESC NULLS LAST, population DESC NULLS LAST, continent DESC NULLS LAST, location DESC NULLS LAST) AS rn
  FROM country_days
) WHERE rn = 1
