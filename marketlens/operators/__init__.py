"""Reports: functions from the table bundle to a result DataFrame."""
