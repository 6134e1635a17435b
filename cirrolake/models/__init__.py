"""Models trained on Silver-layer readings: baselines, forecasts, zones and fault detectors."""
