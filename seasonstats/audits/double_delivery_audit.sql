-- Batters' season totals with every delivery, less the same totals with each line once.
WITH delivered AS (
    SELECT
        player_id, year(game_date)::INT AS season, count(*) AS g,
        sum(coalesce(pa, 0))::BIGINT AS pa, sum(coalesce(h, 0))::BIGINT AS h
    FROM batter_daily GROUP BY ALL
), once AS (
    SELECT
        player_id, year(game_date)::INT AS season, count(*) AS g,
        sum(coalesce(pa, 0))::BIGINT AS pa, sum(coalesce(h, 0))::BIGINT AS h
    FROM (SELECT DISTINCT * FROM batter_daily) GROUP BY ALL
), teams AS (
    SELECT player_id, season, team FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, floor(team_g * 3.1) AS needed
    FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
)
SELECT
    player_id, season,
    delivered.g, delivered.g - once.g AS extra_g,
    delivered.pa, delivered.pa - once.pa AS extra_pa,
    delivered.h, delivered.h - once.h AS extra_h,
    coalesce(delivered.pa >= needed AND once.pa < needed, false) AS qualified_by_copies
FROM delivered
JOIN once USING (player_id, season)
LEFT JOIN teams USING (player_id, season)
LEFT JOIN clubs USING (team, season)
WHERE delivered.g > once.g
