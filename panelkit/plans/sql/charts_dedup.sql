-- Distinct raw chart rows.
SELECT DISTINCT title, rank, date, artist, url, region, chart, trend, streams FROM chart_entries
