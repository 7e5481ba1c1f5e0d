"""Encounter analytics: latest visits, averages, calendars, cohorts and care networks."""
