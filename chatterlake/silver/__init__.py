"""Silver layer: cleaned posts and users tables, each covering both platforms."""
