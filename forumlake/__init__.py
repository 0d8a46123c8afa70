"""Loading, maintenance, reporting and analysis of a forum's activity log on Apache Spark."""
