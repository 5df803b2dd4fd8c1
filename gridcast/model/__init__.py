"""Feature engineering, boosted trees, bagging, validation and hyperparameter search with MLlib."""
