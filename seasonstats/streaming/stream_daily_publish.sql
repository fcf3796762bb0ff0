-- Batters' daily documents once the stream has ended.
SELECT
    concat_ws('_', player_id, game_date, 'daily') AS id,
    player_id,
    year(game_date)::INT AS season,
    game_date, opponent, pa, ab, h, hr,
    round((h / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS game_avg,
    loaded_at
FROM batter_daily
QUALIFY row_number() OVER (PARTITION BY player_id, game_date ORDER BY loaded_at DESC) = 1
