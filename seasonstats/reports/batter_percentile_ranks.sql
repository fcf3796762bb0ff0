-- Percentile ranks among a season's regular batters.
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
        sum(coalesce(so, 0))::BIGINT AS so
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
)
SELECT
    player_id, season,
    count(*) OVER (PARTITION BY season) AS pool,
    100 * cume_dist() OVER (PARTITION BY season ORDER BY h / ab) AS avg_pct,
    100 * cume_dist() OVER (PARTITION BY season ORDER BY (doubles + 2 * triples + 3 * hr) / ab)
        AS power_pct,
    100 * cume_dist() OVER (PARTITION BY season ORDER BY bb / pa) AS walk_pct,
    100 * cume_dist() OVER (PARTITION BY season ORDER BY so / pa) AS strikeout_pct
FROM totals WHERE pa >= 100 AND ab > 0
