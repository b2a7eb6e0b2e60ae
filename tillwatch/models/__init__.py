"""Training, storing, explaining and promoting fraud models."""
