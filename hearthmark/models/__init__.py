"""Price regressors, outlier detection and hyperparameter search."""
