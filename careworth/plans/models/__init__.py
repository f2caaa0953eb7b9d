"""Statistical models fitted to the scored hospitals."""
