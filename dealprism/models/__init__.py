"""Models for order rates, label imputation, forecasting and segmentation."""
