-- Pitchers' season documents. Rates are rounded half up on their decimal text.
WITH main AS (
    SELECT * FROM pitcher_yearly WHERE sheet = 'basic_2'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), detail AS (
    SELECT * FROM pitcher_yearly WHERE sheet = 'detail_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'pitcher'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(hr, 0))::BIGINT AS hr,
        sum(coalesce(bb, 0))::BIGINT AS bb,
        sum(coalesce(hbp, 0))::BIGINT AS hbp,
        sum(coalesce(so, 0))::BIGINT AS so,
        sum(coalesce(r, 0))::BIGINT AS r,
        sum(coalesce(er, 0))::BIGINT AS er,
        count(*) FILTER (res = '승') AS w,
        count(*) FILTER (res = '패') AS l,
        count(*) FILTER (res = '세') AS sv,
        count(*) FILTER (res = '홀') AS hld,
        first(season_era ORDER BY game_date DESC, season_era DESC NULLS LAST) AS era,
        sum(round(ip::VARCHAR::DECIMAL(38, 20), 3)) AS t
    FROM pitcher_daily WHERE game_date IS NOT NULL GROUP BY ALL
), joined AS (
    SELECT
        player_id, season, main.player_name, main.team, main.tbf, main.np, main.sac, main.sf,
        detail.doubles, detail.triples, totals.* EXCLUDE (player_id, season)
    FROM main
    LEFT JOIN detail USING (player_id, season)
    LEFT JOIN totals USING (player_id, season)
), filled AS (
    SELECT player_name, team, coalesce(COLUMNS(* EXCLUDE (player_name, team)), 0) FROM joined
), unrounded AS (
    SELECT
        *,
        floor(t)::DOUBLE + CASE
            WHEN t - floor(t) < 0.3 THEN 0
            WHEN t - floor(t) < 0.6 THEN 0.333e0
            WHEN t - floor(t) < 0.9 THEN 0.667e0
            ELSE 1
        END AS ip,
        w / nullif(w + l, 0) AS wpct,
        (h + bb) / nullif(ip, 0) AS whip,
        h / nullif(tbf - bb - hbp - sf - sac, 0) AS avg,
        (h - hr) / nullif(tbf - bb - hbp - sac - so - hr, 0) AS babip,
        np / nullif(g, 0) AS p_g,
        np / nullif(ip, 0) AS p_ip,
        so / nullif(ip, 0) * 9 AS k_9,
        bb / nullif(ip, 0) * 9 AS bb_9,
        so / nullif(bb, 0) AS k_bb,
        (h + bb + hbp) / nullif(tbf::BIGINT - sac, 0) AS obp,
        (h + doubles + triples::BIGINT * 2 + hr * 3) / nullif(tbf - bb - hbp - sf - sac, 0) AS slg
    FROM filled
), rounded AS (
    SELECT
        * EXCLUDE (p_g, p_ip, whip, k_9, bb_9, k_bb, wpct, avg, babip, obp, slg),
        round(COLUMNS('^(p_g|p_ip)$')::VARCHAR::DECIMAL(38, 20), 1)::DECIMAL(18, 1)::DOUBLE,
        round(COLUMNS('^(whip|k_9|bb_9|k_bb)$')::VARCHAR::DECIMAL(38, 20), 2)
            ::DECIMAL(18, 2)::DOUBLE,
        round(COLUMNS('^(wpct|avg|babip|obp|slg)$')::VARCHAR::DECIMAL(38, 20), 3)
            ::DECIMAL(18, 3)::DOUBLE
    FROM unrounded
), rated AS (
    SELECT *, round((obp + slg)::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS ops
    FROM rounded
)
SELECT
    concat_ws('_', player_id, season, 'yearly') AS id,
    'yearly' AS data_type,
    player_id, season, player_name, team, tbf, np, sac, sf, doubles, triples,
    g, h, hr, bb, hbp, so, r, er, w, l, sv, hld, era, ip,
    coalesce(wpct, 0) AS wpct,
    coalesce(whip, 0) AS whip,
    coalesce(avg, 0) AS avg,
    coalesce(babip, 0) AS babip,
    coalesce(p_g, 0) AS p_g,
    coalesce(p_ip, 0) AS p_ip,
    coalesce(k_9, 0) AS k_9,
    coalesce(bb_9, 0) AS bb_9,
    coalesce(k_bb, 0) AS k_bb,
    coalesce(obp, 0) AS obp,
    coalesce(slg, 0) AS slg,
    coalesce(ops, 0) AS ops,
    CASE WHEN team_g <= ip THEN 'Y' ELSE 'N' END AS is_regulated
FROM rated LEFT JOIN clubs USING (team, season)
