-- The searchable index of pitchers.
WITH main AS (
    SELECT * FROM pitcher_yearly WHERE sheet = 'basic_2'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'pitcher'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(round(ip::VARCHAR::DECIMAL(38, 20), 3)) AS t
    FROM pitcher_daily WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT
    concat_ws('_', player_id, 'pitcher') AS id,
    'pitcher' AS data_type,
    player_id, season, player_name, team,
    CASE WHEN team_g <= floor(coalesce(t, 0) + 0.1) THEN 'Y' ELSE 'N' END AS is_regulated,
    throwing, hitting, pos
FROM main
LEFT JOIN clubs USING (team, season)
LEFT JOIN totals USING (player_id, season)
LEFT JOIN (SELECT DISTINCT player_id, throwing, hitting FROM pitcher_daily) USING (player_id)
LEFT JOIN (SELECT DISTINCT player_id, season, pos FROM fielding) USING (player_id, season)
