"""Machine learning models for enriching dimensions and forecasting from fact data."""
