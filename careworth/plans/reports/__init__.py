"""Reports over the scored hospitals: benchmarks, the review list, peers and distributions."""
