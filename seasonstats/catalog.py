"""Registry of named commands. Each takes a SparkSession and a data root and returns a DataFrame."""

from seasonstats.audits import (
    club_names,
    completeness,
    deliveries,
    leftovers,
    reconciliation,
)
from seasonstats.jobs import (
    batters,
    documents,
    export,
    game_log,
    profiles,
    stats,
    totals,
    versus,
)
from seasonstats.models import network, outings, shrinkage, similarity, sketches
from seasonstats.reports import (
    careers,
    form,
    leaders,
    leagues,
    matchups,
    splits,
    streaks,
)
from seasonstats.sources import roster
from seasonstats.streaming import periods, seasons, spells, versions, workload

JOBS = (
    stats.stats_job,
    stats.nightly_stats_job,
    versus.versus_job,
    batters.batter_current_season_job,
    documents.batter_season,
    documents.pitcher_season,
    documents.batter_daily_documents,
    documents.pitcher_daily_documents,
    documents.batter_situation_documents,
    documents.pitcher_situation_documents,
    documents.fielder_season,
    documents.runner_season,
    documents.team_documents,
    documents.batter_player_index,
    documents.pitcher_player_index,
    profiles.player_profile_documents,
    export.reader_documents_export,
    totals.refresh_batter_totals,
    game_log.game_log_validation,
    game_log.pitching_log_validation,
    game_log.game_log_compaction,
)
STREAMS = (
    versions.stream_daily_publish,
    versions.stream_versus_career_totals,
    seasons.stream_pitcher_season_totals,
    seasons.stream_qualified_batters,
    periods.stream_weekly_batting,
    periods.stream_club_day_scores,
    workload.stream_pitcher_workload_alerts,
    spells.stream_batter_active_spells,
)
AUDITS = (
    roster.roster_csv_read,
    deliveries.roster_path_match,
    deliveries.late_rows_report,
    deliveries.double_delivery_audit,
    deliveries.fielding_field_changes,
    completeness.document_id_collisions,
    completeness.season_coverage_audit,
    completeness.roster_coverage_audit,
    club_names.club_name_repair,
    leftovers.stale_documents,
    reconciliation.innings_drift_audit,
    reconciliation.season_avg_reconciliation,
    reconciliation.season_era_reconciliation,
    reconciliation.splits_reconciliation,
)
REPORTS = (
    leaders.batting_leaders,
    leaders.pitching_leaders,
    leaders.batter_percentile_ranks,
    leaders.team_season_overview,
    leagues.team_batting_rollup,
    leagues.league_adjusted_ops,
    leagues.pitcher_fip,
    leagues.primary_positions,
    careers.batter_career_progress,
    careers.pitcher_career_totals,
    careers.player_club_stints,
    careers.player_name_directory,
    form.batter_rolling_form,
    form.pitcher_rest_splits,
    form.qualification_dates,
    form.pitcher_month_end_era,
    streaks.hitting_streaks,
    splits.batter_situation_extremes,
    splits.pitcher_platoon_table,
    matchups.platoon_matchups,
    matchups.versus_toughest_pitchers,
    matchups.versus_by_club,
    matchups.league_rival_meetings,
)
MODELS = (
    network.matchup_adjusted_averages,
    network.matchup_pools,
    network.matchup_dominance_rank,
    sketches.approx_active_batters,
    sketches.approx_era_quantiles,
    sketches.approx_heavy_player_ids,
    similarity.similar_batter_seasons,
    similarity.pitcher_role_clusters,
    shrinkage.batter_average_projection,
    shrinkage.matchup_strikeout_model,
    shrinkage.split_average_shrinkage,
    outings.pitcher_win_model,
    outings.run_value_weights,
)
CATALOG = (*JOBS, *STREAMS, *AUDITS, *REPORTS, *MODELS)
