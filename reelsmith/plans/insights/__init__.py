"""Analytics on the loaded data: credits, leaderboards, related films and adjusted scores."""
