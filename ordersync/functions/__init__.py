"""Column expressions used by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from ordersync.functions.text import (
    concat_text, left_text, line_number_int, norm_key, trimmed_length,
    job_quantity, request_path, ts_lit,
)
from ordersync.functions.rules import (
    derive_job_status, guard_quantity, is_manufactured,
    normalize_order_status, remap_location, week_start,
)
from ordersync.functions.json import (
    int_member_ok_expr, is_integer_kind, is_number_kind, is_object, json_kind, member, member_bool,
    member_date, member_decimal, member_int, member_text, member_timestamp,
    parse_body,
)

__all__ = [
    "is_manufactured", "concat_text", "left_text", "line_number_int", "norm_key", "trimmed_length",
    "job_quantity", "request_path", "ts_lit", "derive_job_status",
    "guard_quantity", "normalize_order_status", "remap_location",
    "week_start", "is_object", "int_member_ok_expr", "is_integer_kind", "is_number_kind", "json_kind", "member",
    "member_bool", "member_date", "member_decimal", "member_int", "member_text",
    "member_timestamp", "parse_body",
]
