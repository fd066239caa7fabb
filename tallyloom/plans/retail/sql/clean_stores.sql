WITH tidy AS (
    SELECT DISTINCT * EXCLUDE (store, section_name, city, region_name),
        regexp_replace(regexp_replace(regexp_replace(COLUMNS(['store', 'section_name', 'city', 'region_name']),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'),
        '[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*', '-', 'g')
    FROM stores WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(productivity))
SELECT *, strftime(opens_at, '%H:%M') || ' - ' || strftime(closes_at, '%H:%M') AS schedule,
    (60 * (hour(closes_at) - hour(opens_at)) + minute(closes_at) - minute(opens_at) + 1440) % 1440 / 60 AS open_hours,
    100.0 * self_checkouts / nullif(tills + self_checkouts, 0) AS self_checkout_pct
FROM tidy
