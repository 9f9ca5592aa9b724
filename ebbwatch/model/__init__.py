"""MLlib classifiers: training, walk-forward backtesting, scoring and explainability."""
