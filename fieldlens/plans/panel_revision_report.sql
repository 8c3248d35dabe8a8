-- DuckDB statement of the expected result over the country_days and map_features tables.
SELECT iso_code, date, CAST(count(DISTINCT release_ts) AS BIGINT) AS releases, CAST(count(*) AS BIGINT) AS rows,
       min(release_ts) AS first_release, max(release_ts) AS last_release,
       count(DISTINCT struct_pack(total_cases := total_cases, new_cases := new_cases, new_cases_smoothed := new_cases_smoothed, total_deaths := total_deaths, new_deaths := new_deaths, new_deaths_smoothed := new_deaths_smoothed, total_cases_per_million := total_cases_per_million, new_cases_per_million := new_cases_per_million, new_cases_smoothed_per_million := new_cases_smoothed_per_million, total_deaths_per_million := total_deaths_per_million, new_deaths_per_million := new_deaths_per_million, new_deaths_smoothed_per_million := new_deaths_smoothed_per_million, reproduction_rate := reproduction_rate, people_fully_vaccinated_per_hundred := people_fully_vaccinated_per_hundred, total_boosters_per_hundred := total_boosters_per_hundred, stringency_index := stringency_index, population := population)) > 1 AS changed
FROM country_days GROUP BY iso_code, date HAVING count(DISTINCT release_ts) >= 2
