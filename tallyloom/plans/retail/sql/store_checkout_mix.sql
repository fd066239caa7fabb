WITH entries AS (
    SELECT regexp_replace(regexp_replace(regexp_replace(store,
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'),
        '[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*', '-', 'g') AS store, max(COLUMNS(['tills', 'self_checkouts']))
    FROM stores WHERE store IS NOT NULL GROUP BY 1)
SELECT *, 100 * self_checkouts / nullif(tills + self_checkouts, 0) AS self_checkout_pct,
    row_number() OVER (ORDER BY self_checkout_pct DESC NULLS LAST, store) AS place
FROM entries
