"""Machine learning models for patient return, task completion and care utilization."""
