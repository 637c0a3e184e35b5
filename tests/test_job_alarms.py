"""Alarms for unaccepted jobs, over made-up messages and replies that land late."""

import tempfile

from ordersync.sources.schemas import JOB_MESSAGES
from ordersync.streaming.job_alarms import stream_unaccepted_jobs
from tests import builders as B


def test_late_rows_raise_and_withdraw_alarms(spark):
    folder, root = tempfile.mkdtemp(prefix="ordersync-alarms-"), tempfile.mkdtemp(prefix="ordersync-alarms-root-")

    def land(messages, replies):
        sent = [(n, "WH02", "BED", 1, B.at(minutes)) for n, minutes in messages]
        spark.createDataFrame(sent, JOB_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/job_messages.parquet")
        acks = [B.reply("job_ack", n, "{}", status=status, minutes=minutes) for n, status, minutes in replies]
        B.responses(spark, acks).coalesce(1).write.mode("append").parquet(f"{folder}/responses.parquet")
        found = stream_unaccepted_jobs(spark, folder, max_files=1, root=root).orderBy("job_no")
        return [tuple(r) for r in found.collect()]

    refused = ("A_1", 500, 10)
    assert land([("a_1 ", 0), ("B_1", 0), ("C_1", 30)], [refused, refused, ("B_1", 200, 60), ("C_1", 200, 91)]) == [
        ("A_1", B.at(0), 1, None), ("C_1", B.at(30), 0, B.at(91))]
    # A_1's acceptance and an earlier message of B_1 land late; A_1's refusal lands again
    assert land([("B_1", -5)], [refused, ("A_1", 200, 59), ("D_1", 200, 0)]) == [
        ("B_1", B.at(-5), 0, B.at(60)), ("C_1", B.at(30), 0, B.at(91))]
    assert land([("D_1", 1)], [("C_1", None, 31)]) == [
        ("B_1", B.at(-5), 0, B.at(60)), ("C_1", B.at(30), 1, B.at(91)), ("D_1", B.at(1), 0, None)]
