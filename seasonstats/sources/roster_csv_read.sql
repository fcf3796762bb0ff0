-- Every roster line with its player and status.
WITH fields AS (
    SELECT *, trim(split_part(line_text, ',', 1), ' ') AS field
    FROM batter_roster WHERE line_no <> 1
), entries AS (
    SELECT *, CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END AS entry FROM fields
), roster AS (
    SELECT *, CASE WHEN regexp_full_match(entry, '[0-9]{1,18}') THEN entry::BIGINT END AS player_id
    FROM entries
)
SELECT
    source_file, line_no, player_id,
    CASE
        WHEN entry = '' THEN 'blank'
        WHEN player_id IS NULL THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY player_id ORDER BY source_file, line_no) = 1 THEN 'ok'
        ELSE 'repeat'
    END AS status
FROM roster
