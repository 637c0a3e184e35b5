"""Settings shared by every sync step.

The defaults are the business rules of the ERP integration: the warehouse
renamed on sales lines, the item categories that are manufactured, the
audit user written on every change and the staging widths that payload
text must fit.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Run timestamp used when a caller does not pass one.
DEFAULT_NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class SyncConfig:
    """Business constants of the sync; every operator takes one."""

    # Sales-line warehouse renames: a line that names the key is stored at the value.
    location_map: dict = field(default_factory=lambda: {"CPTM": "CPTB"})
    # Item categories that are made to order and get a manufacturing job.
    manufactured_categories: tuple = ("MATT", "BASE")
    # Order statuses that are kept as sent; every other status becomes RELEASED.
    terminal_statuses: tuple = ("CANCELLED", "COMPLETE")
    open_status: str = "RELEASED"
    audit_user: str = "INTEGRATION"
    # Constants of the outbound job message.
    job_category: str = "MAN"
    invoice_method: str = "Manufacture"
    customer_name_width: int = 50
    comment_width: int = 50
    # Action quantity given to newly inserted sales lines.
    default_action_qty: str = "0"
    # Longest order number a request may carry.
    order_number_width: int = 15
    # Parse widths (text is cut to these) and staging widths (cut text must fit).
    header_parse_widths: dict = field(default_factory=lambda: {
        "customer_account_code": 50, "customer_name": 150,
        "customer_branch_code": 10, "warehouse_code": 10,
    })
    header_stage_widths: dict = field(default_factory=lambda: {
        "customer_account_code": 30, "customer_name": 100, "warehouse_code": 4,
    })
    line_parse_widths: dict = field(default_factory=lambda: {
        "warehouse": 10, "measure": 10, "stock_code": 50, "description": 150,
    })
    line_stage_widths: dict = field(default_factory=lambda: {
        "warehouse": 4, "measure": 5, "stock_code": 25, "description": 60,
    })
    # Integer digits a staged ordered quantity may have (decimal(18,5)).
    ordered_stage_digits: int = 13
    item_parse_widths: dict = field(default_factory=lambda: {
        "stock_code": 50, "stock_description": 150, "measure": 20,
        "stock_category": 20, "product_group": 30, "id": 50,
    })
    job_parse_widths: dict = field(default_factory=lambda: {
        "job_no": 50, "job_description": 500, "warehouse_code": 10,
        "stock_code": 50, "delivery_details": 50,
    })
    job_stage_widths: dict = field(default_factory=lambda: {
        "job_no": 30, "job_description": 100,
    })
    recipe_code_width: int = 50
    # ERP request paths per resource (the key is appended, URL-encoded).
    request_paths: dict = field(default_factory=lambda: {
        "report": "/Report/",
        "order": "/Sales%20Order/",
        "item": "/Stock%20Item/",
        "job": "/Job/",
        "recipe": "/Stock%20Recipe/",
    })
