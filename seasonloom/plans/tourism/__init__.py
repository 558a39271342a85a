"""Jobs on quarterly trip counts by region, state and purpose."""
