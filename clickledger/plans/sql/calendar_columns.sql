-- The calendar parts of stat_date.
year(stat_date)::INT AS year,
month(stat_date)::INT AS month,
day(stat_date)::INT AS day,
week(stat_date)::INT AS week,
(isodow(stat_date) - 1)::INT AS dayweek
