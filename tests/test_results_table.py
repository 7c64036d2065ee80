"""The result table, upserts, batch jobs and the diagram export."""

import base64
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from formgraph.plans.conversion import Conversion
from tests import shapes as S

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _row(sid, changed, name="w"):
    return (changed, sid, name, "u", "r", b"eA==", f"/p/{sid}.svg", "No", changed)


def _files(location):
    return {os.path.join(d, f) for d, _, files in os.walk(location + "/rows") for f in files if f.endswith(".parquet")}


def _shape_tables(spark, shapes=range(14)):
    answers = S.shape_answers(shapes, base_sid=100)
    return S.tables(spark, answers, S.headers_for([100 + s for s in shapes]))


def test_every_submission_is_a_result_or_a_reject(spark):
    conversion = Conversion(_shape_tables(spark), cutoff=None)
    results = {r.sid for r in conversion.result_records().select("sid").collect()}
    rejects = {r.sid for r in conversion.rejects.collect()}
    assert not results & rejects and results | rejects == {100 + s for s in range(14)}


def test_payload_round_trips_to_svg_bytes(spark):
    conversion = Conversion(_shape_tables(spark, [1, 7]), cutoff=None)
    rows = conversion.result_records().join(conversion.diagram_svg(), "sid").collect()
    for r in rows:
        payload = bytes(r.decoded_data)
        assert b"\n" not in payload and b"\r" not in payload
        assert base64.b64decode(payload) == r.svg.encode("utf-8")
