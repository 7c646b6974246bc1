"""Machine learning models for planners: skip risk, store size profiles and size demand forecasts."""
