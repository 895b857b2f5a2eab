"""The jobs this package runs over a data folder, by name.

Each entry takes ``(spark, data_dir)``, reads the tables of that folder and returns the
job's result as a DataFrame (jobs that write tables or reports write them below the
session's shared work folder and return what they wrote).
"""

from __future__ import annotations

from market_movers.plans import (
    analytics, approximate, correlation, identities, loads, lookups, models, patterns, publication, quality,
    rankings, revisions, windows)
from market_movers.streaming import jobs as streaming_jobs

JOBS = {
    # rankings
    "intraday_gains": rankings.run_intraday_gains,
    "top_gainers_one_session": rankings.run_top_gainers_one_session,
    "daily_top_gainers": rankings.run_daily_top_gainers,
    "period_top_gainers": rankings.run_period_top_gainers,
    "period_top_gainers_pruned": rankings.run_period_top_gainers_pruned,
    "top_losers_one_session": rankings.run_top_losers_one_session,
    "daily_top_losers": rankings.run_daily_top_losers,
    "period_top_losers": rankings.run_period_top_losers,
    "relative_strength": rankings.run_relative_strength,
    "top_gainers_by_series": rankings.run_top_gainers_by_series,
    "top_gainer_frequency": rankings.run_top_gainer_frequency,
    "rolling_period_gainers": rankings.run_rolling_period_gainers,
    "large_moves": rankings.run_large_moves,
    "monthly_top_gainers": rankings.run_monthly_top_gainers,
    "weekly_top_gainers": rankings.run_weekly_top_gainers,
    "liquid_top_gainers": rankings.run_liquid_top_gainers,
    "top_gap_ups": rankings.run_top_gap_ups,
    # loads
    "load_securities_master": loads.run_load_securities_master,
    "master_row_violations": loads.run_master_row_violations,
    "load_quote_session": loads.run_load_quote_session,
    "backfill_quote_history": loads.run_backfill_quote_history,
    "merge_landing_into_history": loads.run_merge_landing_into_history,
    "daily_refresh": loads.run_daily_refresh,
    "build_equity_quotes": loads.run_build_equity_quotes,
    "normalise_quote_lines": loads.run_normalise_quote_lines,
    "missing_sessions": loads.run_missing_sessions,
    "quote_version_history": revisions.run_quote_version_history,
    "top_gainer_follow_through": revisions.run_top_gainer_follow_through,
    "thirty_session_reports": loads.run_thirty_session_reports,
    "top_gainers_as_known": revisions.run_top_gainers_as_known,
    "period_gains_any_window": windows.run_period_gains_any_window,
    "symbol_history_lookup": lookups.run_symbol_history_lookup,
    "gated_session_publication": publication.run_gated_session_publication,
    # identities and patterns
    "unlisted_symbol_suggestions": identities.run_unlisted_symbol_suggestions,
    "security_identities": identities.run_security_identities,
    "price_pattern_matches": patterns.run_price_pattern_matches,
    "gainers_seen_together": patterns.run_gainers_seen_together,
    "load_count_breaks": patterns.run_load_count_breaks,
    # audits
    "quote_line_violations": quality.run_quote_line_violations,
    "duplicate_quote_keys": quality.run_duplicate_quote_keys,
    "duplicate_master_symbols": quality.run_duplicate_master_symbols,
    "load_counts": quality.run_load_counts,
    "price_consistency_violations": quality.run_price_consistency_violations,
    "file_date_mismatch": quality.run_file_date_mismatch,
    "late_file_arrivals": quality.run_late_file_arrivals,
    "isin_symbol_conflicts": quality.run_isin_symbol_conflicts,
    "unlisted_quoted_symbols": quality.run_unlisted_quoted_symbols,
    "listed_never_quoted": quality.run_listed_never_quoted,
    "redelivery_differences": quality.run_redelivery_differences,
    "history_landing_reconciliation": quality.run_history_landing_reconciliation,
    "prevclose_mismatch": quality.run_prevclose_mismatch,
    # analytics
    "close_to_close_returns": analytics.run_close_to_close_returns,
    "market_breadth": analytics.run_market_breadth,
    "volume_leaders": analytics.run_volume_leaders,
    "session_turnover_by_series": analytics.run_session_turnover_by_series,
    "average_traded_price": analytics.run_average_traded_price,
    "moving_average_close": analytics.run_moving_average_close,
    "week52_high_low": analytics.run_week52_high_low,
    "new_highs_count": analytics.run_new_highs_count,
    "gain_streaks": analytics.run_gain_streaks,
    "session_coverage": analytics.run_session_coverage,
    "stale_quotes": analytics.run_stale_quotes,
    "series_migration": analytics.run_series_migration,
    "split_adjusted_closes": analytics.run_split_adjusted_closes,
    "price_bars": analytics.run_price_bars,
    "split_events": analytics.run_split_events,
    "adjusted_period_top_gainers": analytics.run_adjusted_period_top_gainers,
    "return_volatility": analytics.run_return_volatility,
    "max_drawdown": analytics.run_max_drawdown,
    "equal_weight_market_index": analytics.run_equal_weight_market_index,
    "return_anomaly_scores": analytics.run_return_anomaly_scores,
    "return_autocorrelation": analytics.run_return_autocorrelation,
    "pairwise_return_correlation": correlation.run_pairwise_return_correlation,
    # approximate summaries and models
    "approx_gain_quantiles": approximate.run_approx_gain_quantiles,
    "approx_distinct_symbols": approximate.run_approx_distinct_symbols,
    "sampled_history_summary": approximate.run_sampled_history_summary,
    "approx_top_turnover_symbols": approximate.run_approx_top_turnover_symbols,
    "kmeans_return_profiles": models.run_kmeans_return_profiles,
    "next_session_direction_model": models.run_next_session_direction_model,
    # streams over the landing manifest
    "stream_quote_arrivals": streaming_jobs.run_stream_quote_arrivals,
    "stream_session_top_gainers": streaming_jobs.run_stream_session_top_gainers,
    "stream_load_counts": streaming_jobs.run_stream_load_counts,
    "stream_market_breadth": streaming_jobs.run_stream_market_breadth,
    "stream_gain_streaks": streaming_jobs.run_stream_gain_streaks,
}
