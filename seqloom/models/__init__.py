"""Next-step temperature forecasting, trained in distributed passes over examples or batches."""
