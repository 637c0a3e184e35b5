"""A sync reads the stored lines once for its plan, and publishing doesn't write its tables again."""

from ordersync.operators import orders as O
from ordersync.operators import payloads as P
from ordersync.plans import pipelines as PL
from ordersync.plans import sync as S
from ordersync.sources import tables as T


def test_line_plan_reads_stored_lines_once(spark, sf0001):
    state, responses = T.read_state(spark, sf0001), T.read_responses(spark, sf0001)
    valid = P.order_payloads(responses).filter("reason IS NULL")
    plan = O.line_plan(P.headers_of(valid), P.lines_of(valid), state, O.known_codes(state.items, None))
    scans = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines()
             if "Relation" in line and "document_id" in line]
    assert len(scans) == 1


def test_published_version_names_the_tables_as_the_sync_wrote_them(spark, sf0001):
    result = S.sync_sales_orders(T.read_state(spark, sf0001), T.read_responses(spark, sf0001))
    root = T.new_run_dir(spark, "published-once")
    written = PL._publish(spark, result, root, "v000001")
    paths = T.version_paths(spark, f"{root}/v000001")
    for name in ("master_items", "doc_headers", "doc_lines", "outbox"):
        assert paths[name] == [result.folders[name]]
    assert set(written) == {"master_items", "doc_headers", "doc_lines", "outbox", "log", "rejects"}
    ids = T.read_published_state(spark, root).last_ids
    assert ids["doc_lines"] >= written["doc_lines"].agg({"id": "max"}).first()[0]
