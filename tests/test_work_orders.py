"""Work-order sync and recipe arithmetic (all data made up for the tests).

Job SO1_1 makes A.  The recipe has yield 3 and lists F (id 8, unit KG) x 1,
D (id 5, unit M) x 4.5 and unknown Z x 1.  Run 1 has quantity 2 at CPTB,
active.  Then D's action quantity is set to 7.  Run 2 has quantity 4 at
WH02, inactive.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from ordersync.operators import jobs as J
from ordersync.operators.reports import job_acknowledgement_latency
from ordersync.plans import sync as S
from ordersync.sources.schemas import JOB_MESSAGES
from ordersync.sources.tables import State
from tests.builders import at, item, reply, responses, state


def job(qty, wh, active):
    return {"job": {"job_no": "SO1_1", "job_description": "A", "date_created": "2025-01-09T10:00:00",
                    "date_last_modified": "2025-01-09T10:05:00", "active": active,
                    "warehouse_code": wh, "stock_code": "A", "quantity": qty,
                    "delivery_details": "Deliver"}}


RECIPE = {"stock_recipe": {"recipe_yield": 3, "recipe_lines": [
    {"stock_code": "F", "quantity_required": 1}, {"stock_code": "D", "quantity_required": 4.5},
    {"stock_code": "Z", "quantity_required": 1}]}}


def test_two_runs(spark):
    st = state(spark, [item(1, "A", "MATT"), item(5, "D", uom="M"), item(8, "F", uom="KG")], [], [])
    base = [reply("job_ack", "SO1_1", "{}"), reply("recipe", "A", RECIPE)]
    r1 = S.sync_work_orders(st, responses(spark, base + [reply("job", "SO1_1", job(2, "CPTB", True))]))
    lines1 = {r["line_number"]: r for r in r1.state.lines.collect()}
    assert {k: (v["type"], v["item_id"], v["qty"], v["uom"]) for k, v in lines1.items()} == {
        "0": ("OUTPUT", 1, Decimal("2.00000"), None),
        "1": ("INPUT", 5, Decimal("3.00000"), None),
        "2": ("INPUT", 8, Decimal("0.66667"), None)}
    assert lines1["0"]["to_location"] == "CPTB" and lines1["1"]["from_location"] == "CPTB"

    worked = r1.state.lines.withColumn(
        "action_qty", F.when(F.col("item_id") == 5, F.lit(7).cast("decimal(19,5)")).otherwise(F.col("action_qty")))
    st2 = State(r1.state.items, r1.state.documents, worked)
    r2 = S.sync_work_orders(st2, responses(spark, base + [reply("job", "SO1_1", job(4, "WH02", False), minutes=5)]))
    lines2 = {r["line_number"]: r for r in r2.state.lines.collect()}
    assert {k: (v["qty"], v["uom"]) for k, v in lines2.items()} == {
        "0": (Decimal("2.00000"), None), "1": (Decimal("3.00000"), "M"), "2": (Decimal("1.33333"), "KG")}
    assert lines2["0"]["to_location"] == "WH02" and lines2["2"]["from_location"] == "WH02"
    assert [r["status"] for r in r2.state.documents.collect()] == ["RELEASED"]


def test_recipe_arithmetic(spark):
    cases = [(1, 3, 10, "3.33333"), (1, 3, 3, "1.00000"), (2, 3, 2.5, "1.66667"),
             (0.0005, 1, 1, "0.00100"), (1, 200.010, 0.001, "0.00001")]
    rows = []
    for i, (req, yld, qty, _) in enumerate(cases):
        key = f"J{i}"
        rows += [reply("job_ack", key, "{}"),
                 reply("job", key, {"job": {"job_no": key, "stock_code": f"P{i}", "quantity": qty}}),
                 reply("recipe", f"P{i}", {"stock_recipe": {"recipe_yield": yld,
                                                            "recipe_lines": [{"stock_code": "X", "quantity_required": req}]}})]
    got = {r["job_no"]: r["required"] for r in J.component_requirements(responses(spark, rows)).collect()}
    assert got == {f"J{i}": Decimal(c[3]) for i, c in enumerate(cases)}


def test_zero_yield_gives_no_components(spark):
    rows = [reply("job_ack", "J", "{}"),
            reply("job", "J", {"job": {"job_no": "J", "stock_code": "P", "quantity": 1}}),
            reply("recipe", "P", {"stock_recipe": {"recipe_yield": 0,
                                                   "recipe_lines": [{"stock_code": "X", "quantity_required": 1}]}})]
    assert J.component_requirements(responses(spark, rows)).count() == 0


def test_acknowledgements_count_for_the_last_message_before_them(spark):
    sent = [("SO1_1", "WH", "A", 1, at(0)), ("SO1_1", "WH", "A", 1, at(0)), ("so1_1 ", "WH", "A", 1, at(10)),
            ("SO2_1", None, "A", 1, at(0)), ("SO3_1", "WH", "A", 1, at(5))]
    rows = [reply("job_ack", "SO1_1", "{}", minutes=-1), reply("job_ack", "SO1_1", "{}", minutes=12),
            reply("job_ack", "SO1_1", "{}", minutes=11), reply("job_ack", "SO3_1", "{}", minutes=5),
            reply("job_ack", "SO2_1", "{}", minutes=3, status=500)]
    df = job_acknowledgement_latency(spark.createDataFrame(sent, JOB_MESSAGES), responses(spark, rows))
    got = {r["warehouse_code"]: tuple(r)[2:] for r in df.collect()}
    assert got == {"WH": (3, 2, 30.0, 60.0), None: (1, 0, None, None)}
