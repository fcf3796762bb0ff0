-- Pitchers' daily documents.
SELECT
    concat_ws('_', player_id, game_date, 'daily') AS id,
    'daily' AS data_type,
    player_id,
    year(game_date)::INT AS season,
    game_date, opponent, res,
    round(ip::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS ip,
    h, hr, bb, hbp, so, r, er, season_era, throwing, hitting, note
FROM pitcher_daily
QUALIFY row_number() OVER (PARTITION BY player_id, game_date ORDER BY loaded_at DESC) = 1
