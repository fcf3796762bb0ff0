-- Batters' daily documents.
SELECT
    concat_ws('_', player_id, game_date, 'daily') AS id,
    'daily' AS data_type,
    player_id,
    year(game_date)::INT AS season,
    game_date, opponent, pa, ab, r, h, doubles, triples, hr, rbi, bb, hbp, so, gdp, season_avg,
    round((h / nullif(ab, 0))::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS game_avg,
    throwing, hitting, note
FROM batter_daily
QUALIFY row_number() OVER (PARTITION BY player_id, game_date ORDER BY loaded_at DESC) = 1
