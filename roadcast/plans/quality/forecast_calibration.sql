WITH scored AS (
    SELECT (label > 3)::DOUBLE AS flowed, len(features) AS n,
        [0.0::DOUBLE] || [list_dot_product(features, weights[k * n + 1:(k + 1) * n]) FOR k IN range(6)] AS scores
    FROM {{history_samples}}
    JOIN (FROM {{serving_models}} WHERE weights IS NOT NULL) USING (target_id)
), chances AS (
    SELECT flowed, [exp(score - list_max(scores)) FOR score IN scores] AS odds,
        round(list_sum(odds[5:7]) / list_sum(odds), 9) AS chance
    FROM scored
)
SELECT least(floor(chance * 10), 9)::INTEGER AS bin, count(*) AS n_samples, avg(chance) AS mean_chance,
    avg(flowed) AS free_share, avg((chance - flowed) ^ 2) AS brier_score
FROM chances
GROUP BY bin
