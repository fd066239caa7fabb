-- uses: matched_sales
WITH entries AS (
    SELECT city, store, max(COLUMNS(['staff', 'tills', 'self_checkouts', 'skus', 'productivity']))
    FROM matched_sales GROUP BY city, store)
SELECT city, count(*) AS store_count, sum(COLUMNS(['staff', 'tills', 'self_checkouts']))::BIGINT,
    sum(DISTINCT skus)::BIGINT AS distinct_skus_sum,
    100 * sum(self_checkouts) / nullif(sum(tills + self_checkouts), 0) AS self_checkout_pct,
    avg(productivity) FILTER (self_checkouts > 0) AS productivity_with_self,
    avg(productivity) FILTER (self_checkouts = 0) AS productivity_without_self
FROM entries GROUP BY city
