"""DataFrame transformations that process all farms at once without loading an entire farm into a single task."""
