"""Query plans: silver, the KPI catalogue, the batch pipeline, change-feed and quality jobs."""
