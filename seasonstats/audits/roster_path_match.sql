-- The game-log files whose path contains a roster entry.
WITH fields AS (
    SELECT *, trim(split_part(line_text, ',', 1), ' ') AS field
    FROM batter_roster WHERE line_no <> 1
), entries AS (
    SELECT *, CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END AS entry FROM fields
), roster AS (
    SELECT *, CASE WHEN regexp_full_match(entry, '[0-9]{1,18}') THEN entry::BIGINT END AS player_id
    FROM entries
), listed AS (
    SELECT DISTINCT entry, player_id FROM roster WHERE player_id IS NOT NULL
), files AS (
    SELECT
        source_file,
        count(*) AS games,
        bool_or(player_id IN (SELECT player_id FROM listed)) AS on_roster
    FROM batter_daily GROUP BY source_file
), searched AS (
    SELECT
        source_file,
        games,
        (SELECT count(*) FROM listed WHERE contains(source_file, entry)) AS entries,
        on_roster
    FROM files
)
SELECT * FROM searched WHERE entries > 0 OR NOT EXISTS (SELECT 1 FROM listed)
