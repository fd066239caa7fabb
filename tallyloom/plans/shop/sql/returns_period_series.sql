-- uses: ledger
WITH calendar AS (
    SELECT unnest(generate_series(min(tran_date), max(tran_date), INTERVAL 1 DAY))::DATE AS tran_date FROM ledger),
periods AS (
    SELECT tran_date, unnest(['week', 'month', 'year']) AS period_kind,
        unnest([date_trunc('week', tran_date)::DATE + 6, last_day(tran_date), make_date(year(tran_date), 12, 31)])
            AS period_end
    FROM calendar)
SELECT period_kind, period_end, count(customer_id) AS visits, coalesce(sum(bought), 0)::BIGINT AS units_bought,
    sum(if(qty > 0, amount, 0)) AS amount_bought, coalesce(sum(returned), 0)::BIGINT AS units_returned
FROM periods LEFT JOIN ledger USING (tran_date) GROUP BY ALL
