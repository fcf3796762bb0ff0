-- Player-seasons that lack a sheet, games or the club's number of games.
WITH sightings (side, player_id, season, kind, sheet, team, loaded_at) AS (
    SELECT
        'batter', player_id, season,
        if(sheet = 'basic_1', 'main', 'other'), sheet, team, loaded_at
    FROM batter_yearly WHERE sheet IN ('basic_1', 'basic_2', 'detail')
    UNION ALL
    SELECT
        'pitcher', player_id, season,
        if(sheet = 'basic_2', 'main', 'other'), sheet, team, loaded_at
    FROM pitcher_yearly WHERE sheet IN ('basic_2', 'detail_1')
    UNION ALL
    SELECT 'batter', player_id, year(game_date)::INT, 'game', NULL, NULL, loaded_at
    FROM batter_daily
    UNION ALL
    SELECT 'pitcher', player_id, year(game_date)::INT, 'game', NULL, NULL, loaded_at
    FROM pitcher_daily
), seasons AS (
    SELECT
        side, player_id, season,
        NOT bool_or(kind = 'main') AS no_main_sheet,
        count(DISTINCT sheet) FILTER (kind = 'other') < if(side = 'batter', 2, 1) AS no_other_sheet,
        NOT bool_or(kind = 'game') AS no_games,
        first(team ORDER BY loaded_at DESC) FILTER (kind = 'main') AS team_name
    FROM sightings WHERE season IS NOT NULL GROUP BY side, player_id, season
), clubs AS (
    SELECT * FROM team_yearly
    QUALIFY row_number() OVER (PARTITION BY team_name, season, side ORDER BY loaded_at DESC) = 1
)
SELECT
    side, player_id, season, no_main_sheet, no_other_sheet, no_games,
    NOT no_main_sheet AND team_g IS NULL AS no_team_games
FROM seasons LEFT JOIN clubs USING (team_name, season, side)
WHERE no_main_sheet OR no_other_sheet OR no_games OR no_team_games
