-- The landed feed: every delivered row with twelve of its fields.
SELECT date, country, state, fips, actuals.cases AS cases, actuals.deaths AS deaths,
       actuals.contactTracers AS contactTracers, actuals.newCases AS newCases, actuals.newDeaths AS newDeaths,
       metrics.vaccinationsCompletedRatio AS vaccinationsCompletedRatio,
       actuals.vaccinesAdministered AS vaccinesAdministered, cdcTransmissionLevel
FROM state_daily
