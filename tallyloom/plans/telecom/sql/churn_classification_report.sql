WITH guesses AS (
    SELECT churn, if(contract = 'Month-to-month' AND tenure <= 12, 'Yes', 'No') AS guess
    FROM telecom_customers WHERE churn IS NOT NULL),
classes AS (
    SELECT label, count(*) FILTER (churn = label) AS support, count(*) FILTER (guess = label) AS predicted_count,
        count(*) FILTER (churn = guess) AS hits, coalesce(hits / nullif(predicted_count, 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (SELECT *, unnest(list_distinct([churn, guess])) AS label FROM guesses) GROUP BY label),
report AS (
    SELECT 'class' AS row_kind, * FROM classes
    UNION ALL
    SELECT 'average', weighting, sum(COLUMNS(['support', 'predicted_count', 'hits']))::BIGINT,
        sum(COLUMNS('_score$') * weight) / sum(weight)
    FROM (SELECT *, unnest(['macro', 'weighted']) AS weighting, unnest([1, support]) AS weight FROM classes)
    GROUP BY weighting)
SELECT *, (SELECT sum(hits) / sum(support) FROM classes) AS accuracy FROM report
