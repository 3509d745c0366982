"""ML jobs trained on historical data. Each is evaluated against a baseline on a later holdout period."""
