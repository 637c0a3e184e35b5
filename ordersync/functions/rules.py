"""Business rules expressed as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersync.config import SyncConfig
from ordersync.functions.text import _col, norm_key


def normalize_order_status(c, cfg: SyncConfig = SyncConfig()) -> Column:
    """Terminal statuses pass through upper-cased; anything else, including NULL
    and misspellings such as ``COMPLETED``, is the open status."""
    k = norm_key(c)
    return F.when(k.isin(*cfg.terminal_statuses), k).otherwise(F.lit(cfg.open_status))


def derive_job_status(active) -> Column:
    """An active job is RELEASED; inactive or unknown is COMPLETE."""
    return F.when(_col(active).eqNullSafe(True), F.lit("RELEASED")).otherwise(F.lit("COMPLETE"))


def remap_location(c, cfg: SyncConfig = SyncConfig()) -> Column:
    """Rename sales-line warehouses (exact match) as configured."""
    c = _col(c)
    out = None
    for src, dst in cfg.location_map.items():
        out = (F.when(c == src, F.lit(dst)) if out is None
               else out.when(c == src, F.lit(dst)))
    return c if out is None else out.otherwise(c)


def guard_quantity(old, new, actioned) -> Column:
    """Take the new quantity only when it is at least the quantity already
    worked (missing counts as 0); otherwise keep the old quantity."""
    new = _col(new)
    return F.when(new.isNotNull() & (F.coalesce(_col(actioned), F.lit(0)) <= new), new) \
            .otherwise(_col(old))


def week_start(d) -> Column:
    """Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def is_manufactured(category, cfg: SyncConfig = SyncConfig()) -> Column:
    """Items of these categories are made to order and get a manufacturing job."""
    return _col(category).isin(*cfg.manufactured_categories)
