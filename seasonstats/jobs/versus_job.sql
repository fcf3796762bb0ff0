-- The container that the head-to-head job fills.
SELECT
    'versus' AS data_type,
    concat_ws('_', pitcher_id, batter_id, season, 'versus') AS id,
    season, pitcher_id, pitcher, pitcher_team, batter_id, batter, batter_team, pa, ab, h, hr, bb, so
FROM versus
QUALIFY row_number() OVER (PARTITION BY pitcher_id, batter_id, season ORDER BY loaded_at DESC) = 1
UNION ALL BY NAME
SELECT DISTINCT
    'player_pitcher' AS data_type,
    concat_ws('_', pitcher_id, season, 'player_pitcher') AS id,
    season, pitcher_id, pitcher, pitcher_team
FROM versus
UNION ALL BY NAME
SELECT DISTINCT
    'player_batter' AS data_type,
    concat_ws('_', batter_id, season, 'player_batter') AS id,
    season, batter_id, batter, batter_team
FROM versus
