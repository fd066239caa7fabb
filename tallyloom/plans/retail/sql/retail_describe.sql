-- uses: clean_sales
WITH measures AS (SELECT COLUMNS(* EXCLUDE (section_id, store, sale_date))::DOUBLE FROM clean_sales)
SELECT 'count' AS statistic, count(COLUMNS(*))::DOUBLE FROM measures
UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM measures
UNION ALL SELECT 'std', stddev_samp(COLUMNS(*)) FROM measures
UNION ALL SELECT 'min', min(COLUMNS(*)) FROM measures
UNION ALL SELECT '25%', quantile_cont(COLUMNS(*), 0.25) FROM measures
UNION ALL SELECT '50%', quantile_cont(COLUMNS(*), 0.5) FROM measures
UNION ALL SELECT '75%', quantile_cont(COLUMNS(*), 0.75) FROM measures
UNION ALL SELECT 'max', max(COLUMNS(*)) FROM measures
