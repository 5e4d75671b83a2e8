"""The gold layer: daily metrics and leaderboards, and their export to a database."""
