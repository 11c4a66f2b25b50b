"""reelstat: batch and streaming analytics over movie-ratings data on Spark."""
