-- Which parts of the custom fields are filled in, year by year.
SELECT
    year(custom_date) AS entry_year,
    count(*) AS entry_count,
    count(custom_text) AS with_text,
    count(custom_numeric) AS with_number
FROM custom_fields
GROUP BY entry_year
