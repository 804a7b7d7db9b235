"""Holdfast: churn and retention analytics on Spark.

``holdfast.plans`` and ``holdfast.streaming`` contain the runnable jobs. They are composed from the
DataFrame functions in ``holdfast.operators`` and ``holdfast.model``.
"""

from holdfast.config import BoostingParams, Settings

__all__ = ["BoostingParams", "Settings"]
