-- Document ids that different records share.
WITH identified (result_set, id, season) AS (
    SELECT 'batter_daily', concat_ws('_', player_id, game_date, 'daily'), year(game_date)::INT
    FROM (SELECT DISTINCT * FROM batter_daily)
    UNION ALL
    SELECT 'player_batter', concat_ws('_', batter_id, season, 'player_batter'), season
    FROM (SELECT DISTINCT batter_id, season, batter, batter_team FROM versus)
    UNION ALL
    SELECT 'pitcher_daily', concat_ws('_', player_id, game_date, 'daily'), year(game_date)::INT
    FROM (SELECT DISTINCT * FROM pitcher_daily)
    UNION ALL
    SELECT 'player_pitcher', concat_ws('_', pitcher_id, season, 'player_pitcher'), season
    FROM (SELECT DISTINCT pitcher_id, season, pitcher, pitcher_team FROM versus)
    UNION ALL
    SELECT 'fielder', concat_ws('_', player_id, season, 'yearly'), season
    FROM (SELECT DISTINCT player_id, season, pos FROM fielding)
)
SELECT *, count(*) AS records FROM identified GROUP BY ALL HAVING count(*) > 1
