-- Base-running season documents.
SELECT
    concat_ws('_', player_id, season, 'yearly') AS id,
    'yearly' AS data_type,
    player_id, season, team, g, sb, cs,
    sb::BIGINT + cs AS sba,
    round((sb / nullif(sba, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DECIMAL(18, 1)::DOUBLE
        AS sb_per
FROM base_running
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_at DESC) = 1
