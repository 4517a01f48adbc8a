"""Exceptions raised by the library."""


class ShopstrataError(Exception):
    """Base class for shopstrata exceptions."""


class DataError(ShopstrataError):
    """The input data cannot produce a meaningful result."""


class ModelError(ShopstrataError):
    """A model is missing, incomplete or trained on different features."""


class PublishError(ShopstrataError):
    """Results could not be loaded into the database; the target tables are unchanged."""


class RunError(ShopstrataError):
    """A job cannot start or resume with its current configuration."""
