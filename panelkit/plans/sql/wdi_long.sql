-- Indicator year columns turned into rows, NULLs and repeated rows kept.
SELECT country_name, country_code, indicator_code, CAST(year AS INTEGER) AS year, value
FROM (SELECT country_name, country_code, indicator_code, 2016 AS year, y2016 AS value FROM indicator_values
  UNION ALL SELECT country_name, country_code, indicator_code, 2017 AS year, y2017 AS value FROM indicator_values
  UNION ALL SELECT country_name, country_code, indicator_code, 2018 AS year, y2018 AS value FROM indicator_values
  UNION ALL SELECT country_name, country_code, indicator_code, 2019 AS year, y2019 AS value FROM indicator_values
  UNION ALL SELECT country_name, country_code, indicator_code, 2020 AS year, y2020 AS value FROM indicator_values
  UNION ALL SELECT country_name, country_code, indicator_code, 2021 AS year, y2021 AS value FROM indicator_values
  UNION ALL SELECT country_name, country_code, indicator_code, 2022 AS year, y2022 AS value FROM indicator_values)
