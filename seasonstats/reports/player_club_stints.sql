-- Careers as unbroken spells with one club.
WITH batters AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), pitchers AS (
    SELECT * FROM pitcher_yearly WHERE sheet = 'basic_2'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), seasons AS (
    SELECT 'batter' AS side, player_id, season, team FROM batters
    UNION ALL
    SELECT 'pitcher', player_id, season, team FROM pitchers
), islands AS (
    SELECT
        *,
        season - row_number() OVER (PARTITION BY side, player_id, team ORDER BY season) AS island
    FROM seasons WHERE team IS NOT NULL
), stints AS (
    SELECT side, player_id, team, min(season) AS first_season, max(season) AS last_season
    FROM islands GROUP BY side, player_id, team, island
)
SELECT
    side, player_id,
    (row_number() OVER career)::INT AS stint,
    team, first_season, last_season,
    lag(team) OVER career AS previous_team
FROM stints WINDOW career AS (PARTITION BY side, player_id ORDER BY first_season)
