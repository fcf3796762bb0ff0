-- Top-ten pitching boards per league and season.
WITH totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(round(3 * coalesce(ip, 0))::BIGINT)::BIGINT AS outs,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(bb, 0))::BIGINT AS bb,
        sum(coalesce(so, 0))::BIGINT AS so,
        sum(coalesce(er, 0))::BIGINT AS er,
        count(*) FILTER (res = '승') AS w,
        count(*) FILTER (res = '패') AS l,
        count(*) FILTER (res = '세') AS sv,
        count(*) FILTER (res = '홀') AS hld
    FROM pitcher_daily WHERE game_date IS NOT NULL GROUP BY ALL
), main AS (
    SELECT * FROM pitcher_yearly WHERE sheet = 'basic_2'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'pitcher'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), entries AS (
    SELECT
        league, season, player_id, team,
        outs > 0 AND outs >= 3 * team_g::BIGINT AS qualified,
        unnest(['so', 'w', 'sv', 'hld', 'era', 'whip']) AS board,
        unnest([so, w, sv, hld, 27 * er / outs, 3 * (h + bb) / outs]) AS value,
        unnest([so > 0, w > 0, sv > 0, hld > 0, qualified, qualified]) AS open,
        unnest([-1, -1, -1, -1, 1, 1]) AS direction
    FROM totals JOIN main USING (player_id, season) JOIN clubs USING (team, season)
    WHERE league IS NOT NULL
)
SELECT
    league, season, board, player_id, team,
    rank() OVER (PARTITION BY league, season, board ORDER BY direction * value)::INT AS place,
    value
FROM entries WHERE open
QUALIFY place <= 10
