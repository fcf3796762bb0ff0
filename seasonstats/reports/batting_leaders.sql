-- Top-ten batting boards per league and season.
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
        sum(coalesce(hr, 0))::BIGINT AS hr,
        sum(coalesce(rbi, 0))::BIGINT AS rbi
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
), main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), entries AS (
    SELECT
        league, season, player_id, team,
        ab > 0 AND floor(team_g * 3.1) <= pa AS qualified,
        unnest(['h', 'hr', 'rbi', 'avg', 'slg']) AS board,
        unnest([h, hr, rbi, h / ab, (h + doubles + 2 * triples + 3 * hr) / ab]) AS value,
        unnest([h > 0, hr > 0, rbi > 0, qualified, qualified]) AS open
    FROM totals JOIN main USING (player_id, season) JOIN clubs USING (team, season)
    WHERE league IS NOT NULL
)
SELECT
    league, season, board, player_id, team,
    rank() OVER (PARTITION BY league, season, board ORDER BY value DESC)::INT AS place,
    value
FROM entries WHERE open
QUALIFY place <= 10
