-- Batters' season documents. Rates are rounded half up on their decimal text.
WITH main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), flies AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_2'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), detail AS (
    SELECT * FROM batter_yearly WHERE sheet = 'detail'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), games AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(COLUMNS('^(pa|ab|r|h|doubles|triples|hr|rbi|bb|hbp|so|gdp)$'))::BIGINT,
        first(season_avg ORDER BY game_date DESC, season_avg DESC NULLS LAST) AS avg
    FROM batter_daily GROUP BY 1, 2
), seasons AS (
    SELECT
        player_id, season, main.player_name, main.team, main.sac, flies.sf,
        detail.ground_outs, detail.air_outs, games.* EXCLUDE (player_id, season),
        h + doubles + triples * 2 + hr * 3 AS tb,
        (h + bb + hbp) / nullif(ab + bb + hbp + flies.sf, 0) AS raw_obp
    FROM main
    LEFT JOIN flies USING (player_id, season)
    LEFT JOIN detail USING (player_id, season)
    LEFT JOIN games USING (player_id, season)
), rated AS (
    SELECT
        *,
        round((tb / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS slg,
        round(raw_obp::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS obp
    FROM seasons LEFT JOIN clubs USING (team, season)
)
SELECT
    concat_ws('_', player_id, season, 'yearly') AS id,
    'yearly' AS data_type,
    player_id, season, player_name, team, sac, sf, ground_outs, air_outs,
    g, pa, ab, r, h, doubles, triples, hr, rbi, bb, hbp, so, gdp, tb,
    doubles + triples + hr AS xbh,
    avg, slg, obp,
    round((slg + obp)::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS ops,
    round((slg - avg)::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS isop,
    round(((obp * 1.8e0 + slg) / 4)::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS gpa,
    round((ground_outs / nullif(air_outs, 0))::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE
        AS go_ao,
    round((bb / nullif(so, 0))::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE AS bb_k,
    CASE WHEN floor(team_g * 3.1) <= pa THEN 'Y' ELSE 'N' END AS is_regulated
FROM rated
