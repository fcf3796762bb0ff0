-- Batting totals per club, league and season.
WITH totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        sum(coalesce(ab, 0))::BIGINT AS ab,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(doubles, 0))::BIGINT AS doubles,
        sum(coalesce(triples, 0))::BIGINT AS triples,
        sum(coalesce(hr, 0))::BIGINT AS hr
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
), main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), players AS (
    SELECT totals.*, team, league
    FROM totals LEFT JOIN main USING (player_id, season) LEFT JOIN clubs USING (team, season)
)
SELECT
    CASE grouping(league, team) WHEN 0 THEN 'team' WHEN 1 THEN 'league' ELSE 'season' END AS level,
    season, league, team,
    count(*) AS players,
    sum(COLUMNS('^(pa|ab|h|hr)$'))::BIGINT,
    sum(h) / nullif(sum(ab), 0) AS avg,
    sum(h + doubles + 2 * triples + 3 * hr) / nullif(sum(ab), 0) AS slg
FROM players GROUP BY season, ROLLUP (league, team)
