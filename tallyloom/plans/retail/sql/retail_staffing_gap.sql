-- uses: matched_sales
WITH ranked AS (
    SELECT store, avg(revenue) AS mean_revenue, max(staff) AS staff,
        row_number() OVER (ORDER BY avg(revenue) DESC, store) AS place,
        row_number() OVER (ORDER BY max(staff) DESC, store) AS staff_place
    FROM matched_sales GROUP BY store)
SELECT own.store, own.place, own.mean_revenue, own.staff, peer.staff AS expected_staff,
    own.staff::BIGINT - peer.staff AS gap
FROM ranked own JOIN ranked peer ON peer.staff_place = own.place
