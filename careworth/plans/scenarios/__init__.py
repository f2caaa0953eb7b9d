"""What-if analysis of the scores and the review list under alternative scoring settings."""
