"""Plans that parse manual entries, log lines and web pages into typed values."""
