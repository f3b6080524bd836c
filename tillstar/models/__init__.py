"""Models fitted on the star schema: forecasting, prediction, segmentation and recommendations."""
