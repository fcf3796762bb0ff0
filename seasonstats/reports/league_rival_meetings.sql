-- Batters' past meetings with the rival pitchers of their league in 2025.
WITH matchups AS (
    SELECT * FROM versus
    QUALIFY row_number()
        OVER (PARTITION BY pitcher_id, batter_id, season ORDER BY loaded_at DESC) = 1
), batters AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1' AND season = 2025
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), pitchers AS (
    SELECT * FROM pitcher_yearly WHERE sheet = 'basic_2' AND season = 2025
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT * FROM team_yearly WHERE season = 2025
    QUALIFY row_number() OVER (PARTITION BY team_name, side ORDER BY loaded_at DESC) = 1
), meetings AS (
    SELECT
        batter_id, pitcher_id,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(hr, 0))::BIGINT AS hr,
        max(season) AS last_met
    FROM matchups GROUP BY ALL
)
SELECT
    batter_id, pitcher_id, home.league,
    batters.team AS batter_team,
    pitchers.team AS pitcher_team,
    pa, ab, h, hr, last_met,
    h / nullif(ab, 0) AS avg
FROM meetings
JOIN batters ON batters.player_id = batter_id
JOIN pitchers ON pitchers.player_id = pitcher_id
JOIN clubs home ON home.team_name = batters.team AND home.side = 'batter'
JOIN clubs away ON away.team_name = pitchers.team AND away.side = 'pitcher'
WHERE home.league = away.league AND batters.team <> pitchers.team AND batter_id <> pitcher_id
