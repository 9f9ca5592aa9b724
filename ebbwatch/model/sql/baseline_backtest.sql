-- Each full-history training row with the churners' and the total weight that predict it.
WITH training AS (
    SELECT * FROM {{rows_in_cells churn_dataset=churn_dataset_full_history}}
    WHERE split = 'training'
), cells AS (
    SELECT fold.date, cell, sum(weight * churn) AS churners, sum(weight) AS everyone
    FROM (SELECT DISTINCT date FROM training) AS fold JOIN training ON label_date <= fold.date
    GROUP BY fold.date, cell
), overall AS (
    SELECT date, sum(churners) AS churners, sum(everyone) AS everyone FROM cells GROUP BY date
)
SELECT client_id, date, sales_net, churn, quali_relation,
    coalesce(cells.churners, overall.churners)::BIGINT AS churn_weight,
    coalesce(cells.everyone, overall.everyone)::BIGINT AS total_weight,
    churn_weight / total_weight AS probability, (2 * churn_weight > total_weight)::INT AS predicted
FROM training JOIN overall USING (date) LEFT JOIN cells USING (date, cell)
