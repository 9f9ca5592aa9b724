"""Input readers and output storage: order lines, ratings, the run log and stored tables."""
