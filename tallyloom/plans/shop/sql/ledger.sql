SELECT * REPLACE (coalesce(if(isnan(amount), NULL, amount), 0) AS amount),
    greatest(qty, 0) AS bought, -least(qty, 0)::BIGINT AS returned
FROM shop_transactions
