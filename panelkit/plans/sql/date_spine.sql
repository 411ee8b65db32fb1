-- Every day from 2017-01-01 to 2021-12-31.
SELECT CAST(d AS DATE) AS date
FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2021-12-31', INTERVAL 1 DAY) g(d)
