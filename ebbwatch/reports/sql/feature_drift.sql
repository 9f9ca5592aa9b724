-- The population stability index of each feature over the bins between its training deciles.
WITH observed AS {{history_values}}, edges AS (
    SELECT feature,
        list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM observed
        WHERE split = 'training' AND isfinite(value)
        GROUP BY feature)
), bins AS (
    SELECT feature, count(*) FILTER (split = 'training') AS in_training,
        count(*) FILTER (split = 'live') AS in_live
    FROM observed LEFT JOIN edges USING (feature)
    GROUP BY feature,
        if(value IS NULL OR isnan(value), -1, len([cut FOR cut IN cuts IF cut < value]))
), shares AS (
    SELECT *,
        greatest(in_training / nullif(sum(in_training) OVER whole, 0), 0.0001) AS t,
        greatest(in_live / nullif(sum(in_live) OVER whole, 0), 0.0001) AS v
    FROM bins
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, coalesce(max(len(cuts)), 0)::INT AS n_edges,
    coalesce(sum(in_training), 0)::BIGINT AS n_training,
    coalesce(sum(in_live), 0)::BIGINT AS n_live,
    if(n_training > 0 AND n_live > 0, sum((v - t) * ln(v / t)), NULL) AS psi
FROM {{feature_names}} LEFT JOIN edges USING (feature) LEFT JOIN shares USING (feature)
GROUP BY feature
