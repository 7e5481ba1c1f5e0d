"""Jobs that analyze medications and prescribers."""
