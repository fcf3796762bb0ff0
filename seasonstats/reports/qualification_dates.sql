-- When each batter reached the plate appearances needed to qualify.
WITH main AS (
    SELECT * FROM batter_yearly WHERE sheet = 'basic_1'
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT team_name AS team, season, league, team_g FROM team_yearly WHERE side = 'batter'
    QUALIFY row_number() OVER (PARTITION BY team_name, season ORDER BY loaded_at DESC) = 1
), marks AS (
    SELECT player_id, season, team, floor(team_g * 3.1)::BIGINT AS needed
    FROM main JOIN clubs USING (team, season) WHERE team_g IS NOT NULL
), running AS (
    SELECT
        player_id, game_date, pa,
        year(game_date)::INT AS season,
        sum(coalesce(pa, 0)) OVER so_far AS pa_so_far,
        count(*) OVER so_far AS games_so_far
    FROM batter_daily
    WINDOW so_far AS (PARTITION BY player_id, year(game_date) ORDER BY game_date)
), seasons AS (
    SELECT
        player_id, season, team, needed,
        sum(coalesce(pa, 0))::BIGINT AS pa,
        min(game_date) FILTER (pa_so_far >= needed) AS reached_on,
        arg_min(games_so_far, game_date) FILTER (pa_so_far >= needed) AS games_taken
    FROM marks LEFT JOIN running USING (player_id, season) GROUP BY ALL
)
SELECT *, greatest(needed - pa, 0) AS lacking FROM seasons
