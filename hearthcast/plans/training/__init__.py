"""Define folds, tune and backtest classifiers, and generate forecasts."""
