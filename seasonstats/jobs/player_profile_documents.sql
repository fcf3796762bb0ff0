-- One nested document per batter.
WITH main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), totals AS (
    SELECT
        player_id,
        year(game_date)::INT AS season,
        count(*) AS g,
        sum(coalesce(h, 0))::BIGINT AS h,
        sum(coalesce(hr, 0))::BIGINT AS hr
    FROM batter_daily WHERE game_date IS NOT NULL GROUP BY ALL
), steals AS (
    SELECT player_id, season, sb FROM base_running
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), played AS (
    SELECT player_id, season, list_sort(list(DISTINCT pos)) AS positions
    FROM fielding WHERE pos IS NOT NULL GROUP BY ALL
)
SELECT
    player_id,
    first(player_name ORDER BY season DESC) FILTER (player_name IS NOT NULL) AS player_name,
    list({
        season: season, team: team, g: coalesce(g, 0), h: coalesce(h, 0), hr: coalesce(hr, 0),
        sb: sb, positions: coalesce(positions, [])
    } ORDER BY season) AS seasons
FROM main
LEFT JOIN totals USING (player_id, season)
LEFT JOIN steals USING (player_id, season)
LEFT JOIN played USING (player_id, season)
GROUP BY player_id
