-- The document ids that the statistics job leaves in an empty store.
WITH documents (container, data_type, season, parts) AS (
    SELECT 'fielder', 'yearly', season, concat_ws('_', player_id, season) FROM fielding
    UNION ALL
    SELECT 'runner', 'yearly', season, concat_ws('_', player_id, season) FROM base_running
    UNION ALL
    SELECT 'team', side, season, concat_ws('_', team_name, season)
    FROM team_yearly WHERE side IN ('batter', 'pitcher', 'fielder', 'runner')
    UNION ALL
    SELECT 'batter', 'yearly', season, concat_ws('_', player_id, season)
    FROM batter_yearly WHERE sheet = 'basic_1'
    UNION ALL
    SELECT 'batter', 'daily', year(game_date)::INT, concat_ws('_', player_id, game_date)
    FROM batter_daily
    UNION ALL
    SELECT 'batter', 'situation', season, concat_ws('_', player_id, season, category)
    FROM batter_situation
    UNION ALL
    SELECT 'consolidated', 'batter', season, player_id::VARCHAR
    FROM batter_yearly WHERE sheet = 'basic_1'
    UNION ALL
    SELECT 'pitcher', 'yearly', season, concat_ws('_', player_id, season)
    FROM pitcher_yearly WHERE sheet = 'basic_2'
    UNION ALL
    SELECT 'pitcher', 'daily', year(game_date)::INT, concat_ws('_', player_id, game_date)
    FROM pitcher_daily
    UNION ALL
    SELECT 'pitcher', 'situation', season, concat_ws('_', player_id, season, category)
    FROM pitcher_situation
    UNION ALL
    SELECT 'consolidated', 'pitcher', season, player_id::VARCHAR
    FROM pitcher_yearly WHERE sheet = 'basic_2'
)
SELECT
    container, data_type, season,
    count(DISTINCT parts) AS ids,
    min(parts || '_' || data_type) AS first_id
FROM documents GROUP BY ALL
