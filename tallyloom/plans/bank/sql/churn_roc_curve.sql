WITH used AS (
    SELECT balance, exited, rank() OVER (ORDER BY balance) + (count(*) OVER (PARTITION BY balance) - 1) / 2 AS mid_rank
    FROM bank_customers WHERE isfinite(balance) AND exited IN (0, 1))
SELECT balance AS threshold, (sum(sum(exited)) OVER w)::BIGINT AS true_positives,
    (sum(sum(1 - exited)) OVER w)::BIGINT AS false_positives,
    true_positives / (SELECT nullif(sum(exited), 0) FROM used) AS tpr,
    false_positives / (SELECT nullif(sum(1 - exited), 0) FROM used) AS fpr,
    (SELECT (avg(mid_rank) FILTER (exited = 1) - (sum(exited) + 1) / 2) / nullif(sum(1 - exited), 0) FROM used) AS auc
FROM used GROUP BY balance WINDOW w AS (ORDER BY balance DESC)
