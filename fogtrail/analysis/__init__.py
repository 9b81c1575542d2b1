"""Mining variants and reports on mined or watchlist patterns."""
