"""DataFrame transformations from raw frames to query results, shared by batch and streaming jobs."""
