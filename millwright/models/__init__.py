"""Statistical models for plant data: forecasting, risk, baselines and scrap analysis."""
