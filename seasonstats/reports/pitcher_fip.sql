-- Fielding-independent pitching on the scale of the league's ERA.
WITH totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(round(3 * coalesce(ip, 0))::BIGINT)::BIGINT AS outs,
        sum(coalesce(hr, 0))::BIGINT AS hr,
        sum(coalesce(bb, 0))::BIGINT AS bb,
        sum(coalesce(hbp, 0))::BIGINT AS hbp,
        sum(coalesce(so, 0))::BIGINT AS so,
        sum(coalesce(er, 0))::BIGINT AS er
    FROM pitcher_daily WHERE game_date IS NOT NULL GROUP BY ALL
), main AS (
    SELECT * FROM pitcher_yearly WHERE sheet = 'basic_2'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'pitcher'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), pitchers AS (
    SELECT player_id, season, league, outs, er, 13 * hr + 3 * (bb + hbp) - 2 * so AS weighted
    FROM totals JOIN main USING (player_id, season) JOIN clubs USING (team, season)
    WHERE league IS NOT NULL AND outs > 0
)
SELECT
    player_id, season, league, outs,
    27 * er / outs AS era,
    27 * sum(er) OVER peers / sum(outs) OVER peers AS league_era,
    3 * weighted / outs + league_era - 3 * sum(weighted) OVER peers / sum(outs) OVER peers AS fip
FROM pitchers WINDOW peers AS (PARTITION BY league, season)
