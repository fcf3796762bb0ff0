-- Pitchers' season totals once the stream has ended.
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
    count(*) FILTER (res = '홀') AS hld,
    max(game_date) AS last_game,
    first(season_era ORDER BY game_date DESC, season_era DESC NULLS LAST) AS era
FROM pitcher_daily WHERE game_date IS NOT NULL GROUP BY ALL
