"""Reusable DataFrame transformations for customer segmentation."""
