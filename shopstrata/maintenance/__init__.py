"""Tables maintained incrementally through merges instead of full rebuilds or appends."""
