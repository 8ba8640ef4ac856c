"""Hourly shop-sales analytics and forecasting on Spark DataFrames.

Till exports, weather observations, search-interest exports, weather-model grids and
shop calendars go in; dense hourly sales series, aligned feature tables, per-shop
linear and tree models, daily forecasts and backtests come out.  Every step is a
DataFrame-to-DataFrame function, so the same code runs on a laptop session and on a
cluster, for one shop or for thousands at once.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
