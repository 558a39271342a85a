"""Jobs over hourly electricity load."""
