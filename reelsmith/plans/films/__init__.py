"""Build the film table by joining and reconciling the infoboxes with the catalog, and validate the join."""
