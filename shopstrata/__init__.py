"""Customer segmentation for an online marketplace, built on Spark."""

from shopstrata.errors import (
    DataError,
    ModelError,
    PublishError,
    RunError,
    ShopstrataError,
)
from shopstrata.settings import KMeansSettings, Settings

__all__ = [
    "DataError",
    "KMeansSettings",
    "ModelError",
    "PublishError",
    "RunError",
    "Settings",
    "ShopstrataError",
]
