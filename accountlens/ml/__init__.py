"""The churn and cross-sell models: features, training, registration and scoring."""
