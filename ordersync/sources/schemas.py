"""Explicit schemas of every table the sync reads or writes."""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_B, _TS, _D = T.BooleanType(), T.TimestampNTZType(), T.DateType()
_Q = T.DecimalType(19, 5)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESPONSES = _schema(("resource", _S), ("key", _S), ("status", _I), ("status_text", _S),
                    ("body", _S), ("received_at", _TS))

ITEMS = _schema(("id", _L), ("code", _S), ("formatted_code", _S), ("description", _S),
                ("uom", _S), ("category", _S), ("type", _S), ("erp_id", _S),
                ("is_active", _B), ("audit_date", _TS), ("audit_user", _S))

DOCUMENTS = _schema(("id", _L), ("number", _S), ("type", _S), ("status", _S),
                    ("description", _S), ("partner_code", _S), ("partner_description", _S),
                    ("erp_location", _S), ("due_date", _D), ("create_date", _TS),
                    ("audit_date", _TS), ("audit_user", _S))

LINES = _schema(("id", _L), ("document_id", _L), ("item_id", _L), ("line_number", _S),
                ("type", _S), ("qty", _Q), ("action_qty", _Q), ("uom", _S), ("comment", _S),
                ("from_location", _S), ("to_location", _S), ("completed", _B),
                ("multiple_entries", _B), ("audit_date", _TS), ("audit_user", _S))

LOG = _schema(("logged_at", _TS), ("json", _S), ("comment", _S), ("resource", _S), ("key", _S))

OUTBOX = _schema(("key", _S), ("method", _S), ("path", _S), ("body", _S))

JOB_MESSAGES = _schema(("job_no", _S), ("warehouse_code", _S), ("stock_code", _S), ("quantity", _I),
                       ("sent_at", _TS))

REJECTS = _schema(("resource", _S), ("key", _S), ("position", _I), ("reason", _S))

# Table name in a data folder -> schema.  The three state tables are the
# item master, the document headers and the document lines.
STATE_TABLES = {"master_items": ITEMS, "doc_headers": DOCUMENTS, "doc_lines": LINES}
TABLES = {"responses": RESPONSES, "job_messages": JOB_MESSAGES, **STATE_TABLES}
