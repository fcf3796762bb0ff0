-- On-base plus slugging relative to the league.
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
        sum(coalesce(bb, 0))::BIGINT AS bb,
        sum(coalesce(hbp, 0))::BIGINT AS hbp
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
), main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), flies AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_2'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), batters AS (
    SELECT
        player_id, season, league, pa, ab,
        h + bb + hbp AS on_base,
        ab + bb + hbp + coalesce(flies.sf, 0) AS chances,
        h + doubles + 2 * triples + 3 * hr AS bases
    FROM totals
    JOIN main USING (player_id, season)
    JOIN clubs USING (team, season)
    LEFT JOIN flies USING (player_id, season)
    WHERE league IS NOT NULL AND ab > 0
)
SELECT
    player_id, season, league, pa,
    on_base / nullif(chances, 0) AS obp,
    bases / ab AS slg,
    sum(on_base) OVER peers / nullif(sum(chances) OVER peers, 0) AS league_obp,
    sum(bases) OVER peers / sum(ab) OVER peers AS league_slg,
    100 * (obp / nullif(league_obp, 0) + slg / nullif(league_slg, 0) - 1) AS ops_plus
FROM batters WINDOW peers AS (PARTITION BY league, season)
