"""Training, tuning, persistence and inference of per-farm models, run for all farms at once."""
