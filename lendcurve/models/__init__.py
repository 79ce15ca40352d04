"""Statistical models of recovery: risk, forecasts, clusters, fitted curves and intervals."""
