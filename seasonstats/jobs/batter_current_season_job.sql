-- What the batter job publishes into an empty store in current mode, for 2025.
WITH fields AS (
    SELECT *, trim(split_part(line_text, ',', 1), ' ') AS field
    FROM batter_roster WHERE line_no <> 1
), entries AS (
    SELECT *, CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END AS entry FROM fields
), roster AS (
    SELECT *, CASE WHEN regexp_full_match(entry, '[0-9]{1,18}') THEN entry::BIGINT END AS player_id
    FROM entries
), main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1' AND contains(source_file, '2025')
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), games AS (
    SELECT
        player_id,
        2025 AS season,
        count(*) AS g,
        sum(COLUMNS('^(pa|ab|h|hr)$'))::BIGINT,
        first(season_avg ORDER BY game_date DESC, season_avg DESC NULLS LAST) AS avg,
        count(DISTINCT game_date) AS dates
    FROM batter_daily
    WHERE year(game_date) = 2025 AND player_id IN (SELECT player_id FROM roster)
    GROUP BY player_id
), splits AS (
    SELECT player_id, season, count(DISTINCT [category]) AS categories
    FROM batter_situation
    WHERE season = 2025 AND player_id IN (SELECT player_id FROM roster)
    GROUP BY ALL
)
SELECT
    player_id, season, player_name, team, g, pa, ab, h, hr, avg,
    CASE WHEN floor(team_g * 3.1) <= pa THEN 'Y' ELSE 'N' END AS is_regulated,
    coalesce(dates, 0) AS daily_docs,
    coalesce(categories, 0) AS situation_docs
FROM main
LEFT JOIN clubs USING (team, season)
LEFT JOIN games USING (player_id, season)
LEFT JOIN splits USING (player_id, season)
