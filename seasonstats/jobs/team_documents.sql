-- The clubs' four season sheets.
SELECT
    concat_ws('_', team_name, season, side) AS id,
    side AS data_type,
    team_name, season, league, team_g, runs, wins, losses, errors, sb, cs
FROM team_yearly
WHERE side IN ('batter', 'pitcher', 'fielder', 'runner')
QUALIFY row_number() OVER (PARTITION BY team_name, season, side ORDER BY loaded_at DESC) = 1
