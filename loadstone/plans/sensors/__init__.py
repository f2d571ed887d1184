"""Room sensor readings: cleaning, daily extremes, table loads and per-room reports."""
