"""The regressors that tasks train and apply, one batch of rows at a time."""
