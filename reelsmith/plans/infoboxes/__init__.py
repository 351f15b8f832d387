"""Filter, normalise, parse and profile infoboxes scraped from film pages."""
