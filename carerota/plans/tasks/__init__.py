"""Recurring tasks: schedules, ownership, status changes, progress and prerequisites."""
