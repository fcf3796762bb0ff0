-- Published innings against recorded outs.
WITH lines AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        round(ip::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3) AS x,
        CASE x - floor(x) WHEN 0.1 THEN 1 WHEN 0.2 THEN 2 END AS scorebook_outs
    FROM pitcher_daily WHERE game_date IS NOT NULL AND ip IS NOT NULL
), seasons AS (
    SELECT
        player_id, season,
        sum(x) AS t,
        sum(coalesce(3 * floor(x) + scorebook_outs, round(3 * x)))::BIGINT AS true_outs,
        count(scorebook_outs) AS scorebook_rows
    FROM lines GROUP BY ALL
)
SELECT
    player_id, season,
    3 * floor(t)::BIGINT + CASE
        WHEN t - floor(t) < 0.3 THEN 0
        WHEN t - floor(t) < 0.6 THEN 1
        WHEN t - floor(t) < 0.9 THEN 2
        ELSE 3
    END AS rule_outs,
    true_outs, scorebook_rows,
    rule_outs - true_outs AS drift
FROM seasons
