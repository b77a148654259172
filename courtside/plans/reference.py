"""Reference SQL for the queries whose result plain SQL can state, keyed by query name."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Reference SQL texts by query name."""
    from courtside.plans import builds, games, playoffs, shooting

    return {
        "league_zone_stats": shooting.LEAGUE_ZONE_STATS_SQL,
        "qualified_zone_shares": shooting.QUALIFIED_ZONE_SHARES_SQL,
        "shooting_zones": shooting.SHOOTING_ZONES_SQL,
        "zone_percentiles": shooting.ZONE_PERCENTILES_SQL,
        "zone_profile": shooting.ZONE_PROFILE_SQL,
        "shot_selection_quality": shooting.SHOT_SELECTION_QUALITY_SQL,
        "three_point_trend": shooting.THREE_POINT_TREND_SQL,
        "signature_zones": shooting.SIGNATURE_ZONES_SQL,
        "player_directory": shooting.PLAYER_DIRECTORY_SQL,
        "compare_players": shooting.COMPARE_PLAYERS_SQL,
        "process_games": games.PROCESS_GAMES_SQL,
        "team_game_results": games.TEAM_GAME_RESULTS_SQL,
        "running_record": games.RUNNING_RECORD_SQL,
        "daily_standings": games.DAILY_STANDINGS_SQL,
        "rolling_scoring": games.ROLLING_SCORING_SQL,
        "home_away_splits": games.HOME_AWAY_SPLITS_SQL,
        "recent_form": games.RECENT_FORM_SQL,
        "team_stats": games.TEAM_STATS_SQL,
        "games_by_season": games.GAMES_BY_SEASON_SQL,
        "games_summary": games.GAMES_SUMMARY_SQL,
        "purge_invalid_teams": games.PURGE_INVALID_TEAMS_SQL,
        "unknown_team_ids": games.UNKNOWN_TEAM_IDS_SQL,
        "reconcile_standings": games.RECONCILE_STANDINGS_SQL,
        "home_court_advantage": games.HOME_COURT_ADVANTAGE_SQL,
        "team_stats_by_season": games.TEAM_STATS_BY_SEASON_SQL,
        "latest_team_stats": games.LATEST_TEAM_STATS_SQL,
        "select_game_window": games.SELECT_GAME_WINDOW_SQL,
        "cleaning_metrics": games.CLEANING_METRICS_SQL,
        "playoff_rounds": playoffs.PLAYOFF_ROUNDS_SQL,
        "playoff_upsets": playoffs.PLAYOFF_UPSETS_SQL,
        "label_upsets": playoffs.LABEL_UPSETS_SQL,
        "upset_listing": playoffs.UPSET_LISTING_SQL,
        "upset_summary": playoffs.UPSET_SUMMARY_SQL,
        "upsetting_teams": playoffs.UPSETTING_TEAMS_SQL,
        "upset_rate_by_season": playoffs.UPSET_RATE_BY_SEASON_SQL,
        "upset_rate_by_conference": playoffs.UPSET_RATE_BY_CONFERENCE_SQL,
        "resolve_opponents": playoffs.RESOLVE_OPPONENTS_SQL,
        "top_seed_form": games.TOP_SEED_FORM_SQL,
        "check_constraints": builds.CHECK_CONSTRAINTS_SQL,
        "check_one_per_group": builds.CHECK_ONE_PER_GROUP_SQL,
    }
