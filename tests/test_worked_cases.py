"""Test audits and reports on small inputs against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from unicodedata import normalize
from seasonstats.audits.completeness import roster_coverage_audit
from seasonstats.audits.deliveries import double_delivery_audit
from seasonstats.audits.reconciliation import season_era_reconciliation
from seasonstats.jobs.game_log import pitching_log_validation
from seasonstats.reports.form import batter_rolling_form
from seasonstats.reports.leaders import batting_leaders
from seasonstats.reports.matchups import league_rival_meetings, versus_toughest_pitchers
from seasonstats.reports.streaks import hitting_streaks
from tests.support.compare import assert_same_rows, rows_of


def may_date(day: int) -> date:
    return date(2025, 4, 30) + timedelta(day)


def make_game(player_id: int, day: int, **overrides) -> dict:
    return {"player_id": player_id, "game_date": may_date(day)} | overrides


def make_sheet(player_id: int, team: str | None, sheet_name: str = "basic_1") -> dict:
    return {"player_id": player_id, "season": 2025, "sheet": sheet_name, "team": team}


def make_club(team_name: str, side: str = "batter", **overrides) -> dict:
    return {
        "team_name": team_name,
        "season": 2025,
        "side": side,
        "league": "North",
    } | overrides


def make_matchup(pitcher_id: int, season: int = 2025, **overrides) -> dict:
    return {"pitcher_id": pitcher_id, "batter_id": 1, "season": season} | overrides


def test_rival_matchups_use_other_teams_in_league_and_latest_fetch(spark, make_root):
    pitcher_teams = {10: "Owls", 11: "Otters", 12: "Yaks", 13: "Otters"}
    root = make_root(
        batter_yearly=[make_sheet(1, "Owls")],
        pitcher_yearly=[
            make_sheet(player_id, team, "basic_2")
            for player_id, team in pitcher_teams.items()
        ],
        team_yearly=[
            make_club("Owls"),
            make_club("Owls", "pitcher"),
            make_club("Otters", "pitcher"),
            make_club("Yaks", "pitcher", league="South"),
        ],
        versus=[
            *(
                make_matchup(pitcher_id, 2024, pa=9, ab=9, h=9)
                for pitcher_id in (10, 11, 12)
            ),
            make_matchup(11, 2024, pa=4, ab=3, h=1, hr=1),
            make_matchup(11, 2020, pa=5, ab=5, h=1),
        ],
    )
    expected = [(1, 11, "North", "Owls", "Otters", 9, 8, 2, 1, 2024, 0.25)]
    assert rows_of(league_rival_meetings(spark, root)) == expected


def test_pitching_validation_reports_first_failed_rule(spark, make_root):
    valid_stats = {"ip": 5.3333, "h": 4, "hr": 4, "r": 2, "er": 2, "res": "승"}
    violations = {
        "no_date": {"game_date": None, "h": None},
        "missing_count": {"er": None, "bb": -1},
        "negative_count": {"bb": -1, "ip": 5.1},
        "ip_not_in_thirds": {"ip": 5.2, "er": 3},
        "earned_over_runs": {"er": 3, "hr": 5},
        "home_runs_over_hits": {"hr": 5, "res": "무"},
        "unknown_decision": {"res": " 승"},
        "future_date": {"loaded_at": datetime(2025, 4, 30, 23, 59)},
    }
    rows = [
        make_game(i, 1) | valid_stats | violation
        for i, violation in enumerate(violations.values())
    ]
    rows.append(
        make_game(9, 1, loaded_at=datetime(2025, 5, 1)) | valid_stats | {"res": None}
    )
    invalid_df = pitching_log_validation(spark, make_root(pitcher_daily=rows))
    assert_same_rows(
        rows_of(invalid_df.select("player_id", "reason")), enumerate(violations)
    )


def test_duplicates_can_push_batter_over_qualifying_threshold(spark, make_root):
    def make_duplicates(player_id: int, pa: int, num_copies: int) -> list[dict]:
        return [
            make_game(player_id, 1, pa=pa, h=1, loaded_at=datetime(2025, 5, 2))
        ] * num_copies

    root = make_root(
        batter_daily=make_duplicates(1, 3, 2)
        + make_duplicates(2, 6, 3)
        + make_duplicates(3, 6, 1),
        batter_yearly=[make_sheet(player_id, "Owls") for player_id in (1, 2, 3)],
        team_yearly=[make_club("Owls", team_g=2)],
    )
    expected = [(1, 2025, 2, 1, 6, 3, 2, 1, True), (2, 2025, 3, 2, 18, 12, 3, 2, False)]
    assert_same_rows(rows_of(double_delivery_audit(spark, root)), expected)


def test_roster_audit_reports_unlisted_and_idle_players(spark, make_root):
    lines = ["2,header", "1,Solmoe", '"3",Vor', "22,Ansu"]
    root = make_root(
        batter_daily=[
            make_game(1, 1),
            make_game(2, 1),
            make_game(2, 9),
            make_game(3, -365),
        ],
        batter_roster=[
            {"line_no": n, "line_text": text} for n, text in enumerate(lines, 1)
        ],
    )
    expected = [
        (2, "unlisted", 2, may_date(9)),
        (3, "idle", 0, None),
        (22, "idle", 0, None),
    ]
    assert_same_rows(rows_of(roster_coverage_audit(spark, root)), expected)


def test_era_reconciliation_handles_both_innings_notations(spark, make_root):
    duplicate_rows = [
        make_game(1, 1, ip=5.1, er=1, season_era=1.69, loaded_at=datetime(2025, 5, 2))
    ] * 2
    unique_rows = [
        make_game(1, 2, ip=3.6667, er=2, season_era=3.0),
        make_game(2, 1, ip=9.0, er=2, season_era=2.01),
        make_game(3, 1, ip=0.0, er=1, season_era=0.0),
    ]
    result_df = season_era_reconciliation(
        spark, make_root(pitcher_daily=duplicate_rows + unique_rows)
    )
    expected = [(1, 27, 3.0, True), (2, 27, 2.0, False), (3, 0, None, None)]
    assert_same_rows(
        rows_of(result_df.select("player_id", "outs", "true_era", "agrees")), expected
    )


def test_leaderboard_includes_all_players_tied_for_tenth(spark, make_root):
    home_runs = [*range(20, 11, -1), 5, 5, 4]
    root = make_root(
        batter_daily=[
            make_game(player_id, 1, hr=hr) for player_id, hr in enumerate(home_runs)
        ],
        batter_yearly=[make_sheet(player_id, "Owls") for player_id in range(12)],
        team_yearly=[make_club("Owls")],
    )
    ranks_df = batting_leaders(spark, root).select("player_id", "place")
    assert_same_rows(rows_of(ranks_df), enumerate([*range(1, 11), 10]))


def test_toughest_pitchers_breaks_ties_by_at_bats_then_id(spark, make_root):
    careers = {5: (10, 1), 4: (10, 1), 6: (20, 2), 7: (9, 0), 8: (10, 2)}
    root = make_root(
        versus=[
            make_matchup(pitcher_id, ab=ab, h=h)
            for pitcher_id, (ab, h) in careers.items()
        ]
    )
    ranks_df = versus_toughest_pitchers(spark, root).select("place", "pitcher_id")
    assert_same_rows(rows_of(ranks_df), [(1, 6), (2, 4), (3, 5)])


def test_rolling_form_window_includes_previous_29_days(spark, make_root):
    root = make_root(
        batter_daily=[make_game(1, day, h=h) for day, h in [(1, 1), (30, 2), (31, 4)]]
    )
    form_df = batter_rolling_form(spark, root).select("game_date", "h")
    assert_same_rows(
        rows_of(form_df), [(may_date(1), 1), (may_date(30), 3), (may_date(31), 6)]
    )


def test_earliest_streak_wins_ties_and_walk_does_not_break_streak(spark, make_root):
    game_stats = [(4, 1), (0, 0), (3, 2), (4, 0), (4, 1), (2, 1)]
    games = [make_game(1, day, ab=ab, h=h) for day, (ab, h) in enumerate(game_stats, 1)]
    expected = [(1, 2025, 2, may_date(1), may_date(3), 2, 2)]
    assert rows_of(hitting_streaks(spark, make_root(batter_daily=games))) == expected
