"""Population feeds: lookback windows with prior-year fallback, profiles and summaries."""
