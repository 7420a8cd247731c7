"""The county-health models, analyses, reports and jobs."""
