"""Control room reporting and safety index evaluation: monitoring, call and trend statistics."""
