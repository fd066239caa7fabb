-- uses: clean_sales, clean_stores, retail_event_days, retail_holidays_clean
SELECT d.*, s.store_id, city, region_name, productivity, staff, skus, tills, self_checkouts, schedule, open_hours,
    self_checkout_pct, coalesce(event_count, 0) AS event_count,
    coalesce(h.description, 'não houve feriado') AS holiday, coalesce(h.status, 'não houve feriado') AS holiday_status,
    coalesce(h.is_fixed, 'não houve feriado') AS holiday_fixed,
    year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month
FROM clean_sales d
LEFT JOIN clean_stores s ON s.section_id = d.section_id AND s.store = d.store
LEFT JOIN retail_event_days e ON e.store_id = s.store_id AND e.store = d.store AND event_date = sale_date
LEFT JOIN retail_holidays_clean h ON h.store_id = s.store_id AND h.store = d.store AND holiday_date = sale_date
