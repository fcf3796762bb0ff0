-- The searchable index of batters.
WITH main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(pa) AS pa
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT
    concat_ws('_', player_id, 'batter') AS id,
    'batter' AS data_type,
    player_id, season, player_name, team,
    CASE WHEN floor(team_g * 3.1) <= pa THEN 'Y' ELSE 'N' END AS is_regulated,
    throwing, hitting, pos
FROM main
LEFT JOIN clubs USING (team, season)
LEFT JOIN totals USING (player_id, season)
LEFT JOIN (SELECT DISTINCT player_id, throwing, hitting FROM batter_daily) USING (player_id)
LEFT JOIN (SELECT DISTINCT player_id, season, pos FROM fielding) USING (player_id, season)
