"""Next-hour load models, with time-ordered tuning and holdout scoring."""
