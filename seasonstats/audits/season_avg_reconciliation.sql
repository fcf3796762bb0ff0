-- Printed running averages against the game lines.
WITH lines AS (SELECT DISTINCT * FROM batter_daily WHERE game_date IS NOT NULL), days AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        game_date,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        list(season_avg) FILTER (season_avg IS NOT NULL) AS printed
    FROM lines GROUP BY ALL
), running AS (
    SELECT *, sum(h) OVER so_far AS hits, sum(ab) OVER so_far AS at_bats
    FROM days WINDOW so_far AS (PARTITION BY player_id, season ORDER BY game_date)
), judged AS (
    SELECT
        *,
        at_bats > 0 AND printed IS NOT NULL AS checked,
        checked AND len([x FOR x IN printed IF abs(x - hits / at_bats) <= 0.00051]) = 0 AS bad
    FROM running
)
SELECT
    player_id, season,
    count(*) FILTER (checked) AS checked_days,
    count(*) FILTER (bad) AS bad_days,
    min(game_date) FILTER (bad) AS first_bad_date,
    CASE WHEN sum(ab) > 0 THEN sum(h) / sum(ab) END AS true_avg
FROM judged GROUP BY player_id, season
