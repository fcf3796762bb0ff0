-- Each player's main position in a season.
WITH played AS (
    SELECT
        player_id, season, pos,
        round(3 * coalesce(ip, 0))::BIGINT AS outs,
        coalesce(po, 0)::BIGINT + coalesce(assists, 0) AS handled,
        handled + coalesce(errors, 0) AS chances
    FROM fielding WHERE pos IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, season, pos ORDER BY loaded_at DESC) = 1
)
SELECT
    player_id, season, pos,
    (count(*) OVER own)::INT AS positions,
    outs,
    outs / nullif(sum(outs) OVER own, 0) AS share,
    handled / nullif(chances, 0) AS fpct,
    sum(handled) OVER peers / nullif(sum(chances) OVER peers, 0) AS position_fpct
FROM played
WINDOW own AS (PARTITION BY player_id, season), peers AS (PARTITION BY season, pos)
QUALIFY row_number() OVER (own ORDER BY outs DESC, pos) = 1
