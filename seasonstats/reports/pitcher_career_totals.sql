-- One career line per pitcher.
WITH totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(round(3 * coalesce(ip, 0))::BIGINT)::BIGINT AS outs,
        sum(coalesce(er, 0))::BIGINT AS er
    FROM pitcher_daily WHERE game_date IS NOT NULL GROUP BY ALL
), best AS (
    SELECT player_id, first(season ORDER BY 27 * er / outs, season) AS best_season
    FROM totals WHERE outs >= 90 GROUP BY player_id
), careers AS (
    SELECT
        player_id,
        count(*) AS g,
        sum(round(3 * coalesce(ip, 0))::BIGINT)::BIGINT AS outs,
        sum(coalesce(so, 0))::BIGINT AS so,
        sum(coalesce(er, 0))::BIGINT AS er,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(bb, 0))::BIGINT AS bb,
        count(*) FILTER (res = '승') AS w,
        count(*) FILTER (res = '패') AS l,
        count(*) FILTER (res = '세') AS sv,
        count(*) FILTER (res = '홀') AS hld,
        min(game_date) AS first_game,
        max(game_date) AS last_game,
        count(DISTINCT year(game_date))::INT AS seasons
    FROM pitcher_daily GROUP BY player_id
)
SELECT
    player_id, g, outs, so, er, w, l, sv, hld,
    27 * er / nullif(outs, 0) AS era,
    3 * (h + bb) / nullif(outs, 0) AS whip,
    first_game, last_game, seasons, best_season
FROM careers LEFT JOIN best USING (player_id)
