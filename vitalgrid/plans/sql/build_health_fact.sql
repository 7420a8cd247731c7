SELECT * FROM fct_county_health_metrics
