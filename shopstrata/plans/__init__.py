"""The segmentation pipeline: its individual steps, the monthly job and the daily job."""
