"""The safety index: hazard labels, weather, the training panel, features, models and scores."""
