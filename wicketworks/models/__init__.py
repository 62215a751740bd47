"""Rating, forecasting and clustering models trained on the match history."""
