"""Models trained on the star schema: baskets, segments, propensities, forecasts and anomalies."""
