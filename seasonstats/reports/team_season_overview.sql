-- League standings with expected wins.
WITH current_sheets AS (
    SELECT *, list_position(['batter', 'pitcher', 'fielder', 'runner'], side) AS precedence
    FROM team_yearly
    QUALIFY row_number() OVER (PARTITION BY team_name, season, side ORDER BY loaded_at DESC) = 1
), clubs AS (
    SELECT
        team_name, season,
        first(league ORDER BY precedence) FILTER (league IS NOT NULL) AS league,
        count(*)::INT AS sheets,
        max(runs) FILTER (side = 'batter') AS scored,
        max(runs) FILTER (side = 'pitcher') AS allowed,
        max(wins) FILTER (side = 'pitcher') AS wins,
        max(losses) FILTER (side = 'pitcher') AS losses,
        max(errors) FILTER (side = 'fielder') AS errors,
        max(sb) FILTER (side = 'runner') AS sb
    FROM current_sheets WHERE precedence > 0 GROUP BY team_name, season
), rated AS (
    SELECT
        *,
        wins / nullif(wins::BIGINT + losses, 0) AS wpct,
        (wins::BIGINT + losses) * scored ^ 2 / nullif(scored ^ 2 + allowed ^ 2, 0) AS expected_wins
    FROM clubs
)
SELECT
    *,
    CASE WHEN league IS NOT NULL AND wpct IS NOT NULL
        THEN rank() OVER (PARTITION BY league, season ORDER BY wpct DESC NULLS LAST)::INT
    END AS place
FROM rated
