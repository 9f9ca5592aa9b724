-- Pearson's correlation of the mean ranks of each pair of features.
WITH ranked AS (
    SELECT client_id, date, feature_no, rank() OVER (PARTITION BY feature ORDER BY number)
        + (count(*) OVER (PARTITION BY feature, number) - 1) / 2 AS mean_rank
    FROM (SELECT *, if(isnan(value), 0, value) AS number FROM {{history_values}})
    WHERE split = 'training'
), vectors AS (
    SELECT list(mean_rank ORDER BY feature_no) AS ranks FROM ranked GROUP BY client_id, date
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(ranks) AS n_rows,
    nullif(corr(ranks[a.feature_no], ranks[b.feature_no]), 'NaN') AS correlation
FROM {{feature_names}} AS a JOIN {{feature_names}} AS b ON a.feature_no < b.feature_no
LEFT JOIN vectors ON true
GROUP BY a.feature, b.feature
