"""Machine learning models for imputation, record matching and search traffic forecasting."""
