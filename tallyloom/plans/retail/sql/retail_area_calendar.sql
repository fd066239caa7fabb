-- uses: retail_mart_build
WITH days AS (
    SELECT DISTINCT store, region_name, city, sale_date, event_count, holiday
    FROM retail_mart_build WHERE store_id IS NOT NULL),
areas AS (
    SELECT area_kind, area, sum(event_count)::BIGINT AS events,
        count(*) FILTER (holiday <> 'não houve feriado') AS holidays, count(DISTINCT store) AS store_count
    FROM (SELECT *, unnest(['region', 'city']) AS area_kind, unnest([region_name, city]) AS area FROM days)
    GROUP BY ALL)
SELECT *, events / store_count AS events_per_store, holidays / store_count AS holidays_per_store,
    100 * events / nullif(sum(events) OVER (PARTITION BY area_kind), 0) AS events_pct,
    100 * holidays / nullif(sum(holidays) OVER (PARTITION BY area_kind), 0) AS holidays_pct
FROM areas
