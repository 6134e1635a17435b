"""Analytics on the Silver readings: dashboards, time series and geospatial reports."""
