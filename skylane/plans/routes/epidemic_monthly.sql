-- Monthly sums of the daily state feed per state; a bad or missing date forms its own group.
WITH dated AS (
    SELECT CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(date AS DATE) END AS d,
           state, actuals.cases AS cases, actuals.deaths AS deaths, actuals.newCases AS new_cases,
           actuals.newDeaths AS new_deaths, actuals.vaccinesAdministered AS vacc
    FROM state_daily
)
SELECT CAST(year(d) AS INTEGER) AS CovidYear, CAST(month(d) AS INTEGER) AS CovidMonth, state,
       CAST(sum(cases) AS BIGINT) AS Cases, CAST(sum(deaths) AS BIGINT) AS Deaths,
       CAST(sum(new_cases) AS BIGINT) AS NewCases, CAST(sum(new_deaths) AS BIGINT) AS NewDeaths,
       CAST(sum(vacc) AS BIGINT) AS VaccAdmin
FROM dated
GROUP BY year(d), month(d), state
