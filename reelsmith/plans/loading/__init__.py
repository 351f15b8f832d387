"""End-to-end ETL job that builds the film table and loads it, along with the ratings, into a target."""
