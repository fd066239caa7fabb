-- uses: forecast_features
WITH dates AS (
    SELECT sale_date, count(*) AS day_rows, row_number() OVER (ORDER BY sale_date) AS date_no,
        count(*) OVER () AS date_count, date_count // 6 AS block
    FROM forecast_features WHERE split = 'train' GROUP BY sale_date),
uses AS (
    SELECT *, date_no <= date_count - (6 - fold) * block AS fits
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM dates)
    WHERE block > 0 AND date_no <= date_count - (5 - fold) * block)
SELECT fold, max(sale_date) FILTER (fits) AS fit_end, min(sale_date) FILTER (NOT fits) AS valid_start,
    max(sale_date) AS valid_end, (sum(day_rows) FILTER (fits))::BIGINT AS fit_rows,
    (sum(day_rows) FILTER (NOT fits))::BIGINT AS valid_rows
FROM uses GROUP BY fold
