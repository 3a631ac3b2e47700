"""Load, validate, report on and export a sales and finance data warehouse with PySpark."""

from tallystar.plans.loads import full_load, incremental_load
from tallystar.sources.delivery import Delivery, read_delivery
from tallystar.storage.store import Store

__all__ = ["Delivery", "Store", "full_load", "incremental_load", "read_delivery"]
