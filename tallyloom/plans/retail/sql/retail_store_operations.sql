-- uses: matched_sales
WITH entries AS (
    SELECT region_name, store, max(COLUMNS(['staff', 'tills', 'self_checkouts', 'skus', 'productivity']))
    FROM matched_sales GROUP BY region_name, store)
SELECT region_name, count(*) AS store_count, sum(staff)::BIGINT AS staff, sum(tills)::BIGINT AS tills,
    sum(self_checkouts)::BIGINT AS self_checkouts, sum(DISTINCT skus)::BIGINT AS distinct_skus_sum,
    100 * sum(self_checkouts) / nullif(sum(tills + self_checkouts), 0) AS self_checkout_pct,
    avg(productivity) FILTER (self_checkouts > 0) AS productivity_with_self,
    avg(productivity) FILTER (self_checkouts = 0) AS productivity_without_self
FROM entries GROUP BY region_name
