-- Fielding season documents.
WITH unrounded AS (
    SELECT
        *,
        (po::BIGINT + assists) / nullif(po::BIGINT + assists + errors, 0) AS handled,
        cs / nullif(sb::BIGINT + cs, 0) * 100 AS caught
    FROM fielding
    QUALIFY row_number() OVER (PARTITION BY player_id, season, pos ORDER BY loaded_at DESC) = 1
)
SELECT
    concat_ws('_', player_id, season, 'yearly') AS id,
    'yearly' AS data_type,
    player_id, season, pos, team, g,
    round(ip::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS ip,
    po, assists, errors, sb, cs,
    round(handled::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(18, 3)::DOUBLE AS fpct,
    round(caught::VARCHAR::DECIMAL(38, 20), 1)::DECIMAL(18, 1)::DOUBLE AS cs_per
FROM unrounded
