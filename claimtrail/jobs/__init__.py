"""Jobs that run plans and either publish the results as reports or update stored tables."""
