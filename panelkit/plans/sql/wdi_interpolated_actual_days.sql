-- Daily indicator blend with the weight dayofyear / length of the year.
WITH norm AS ({{wdi_normalized}}),
pairs AS (
  SELECT c.*, p.rural_population_percent AS p1, p.fertility_rate AS p2, p.gdp_per_capita_usd AS p3,
         p.mobile_subscriptions_per_100 AS p4, p.refugee_population_promille AS p5
  FROM norm c JOIN norm p ON c.country = p.country AND p.year = c.year - 1
),
days AS (
  SELECT pairs.*, CAST(d AS DATE) AS date
  FROM pairs, generate_series(make_date(year, 1, 1)::TIMESTAMP, make_date(year, 12, 31)::TIMESTAMP, INTERVAL 1 DAY) g(d)
  WHERE CAST(d AS DATE) BETWEEN DATE '2017-01-01' AND DATE '2021-12-31'
)
SELECT country, date,
       p1 * (1 - dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) + rural_population_percent * (dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) AS rural_population_percent,
       p2 * (1 - dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) + fertility_rate * (dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) AS fertility_rate,
       p3 * (1 - dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) + gdp_per_capita_usd * (dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) AS gdp_per_capita_usd,
       p4 * (1 - dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) + mobile_subscriptions_per_100 * (dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) AS mobile_subscriptions_per_100,
       p5 * (1 - dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) + refugee_population_promille * (dayofyear(date) / CAST(dayofyear(make_date(year, 12, 31)) AS DOUBLE)) AS refugee_population_promille
FROM days
