"""Transform the five raw datasets into one scored and flagged row per hospital."""
