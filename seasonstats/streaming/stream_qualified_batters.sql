-- The qualified batters once the stream has ended.
WITH main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), marks AS (
    SELECT player_id, season, team, floor(team_g * 3.1)::BIGINT AS needed
    FROM main JOIN clubs USING (team, season) WHERE team_g IS NOT NULL
), totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT player_id, season, team, needed, pa, h / nullif(ab, 0) AS avg
FROM marks JOIN totals USING (player_id, season) WHERE pa >= needed
