"""Landing files and endpoint answers, checked against plain-Python versions."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from fxlake import queries
from fxlake.functions.text import json_elements
from fxlake.sources import endpoint
from fxlake.sources.tables import read_text_file, write_text_file

def _decode(content: bytes):
    try:
        return json.loads(content.decode("utf-8", errors="replace")), True
    except ValueError:
        return None, False


def _records(doc):
    return doc if isinstance(doc, list) else [doc]


def _versions(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/landing_files.parquet").collect()]


def _actions_brute(versions, raw_rows):
    last = {}
    for r in sorted(raw_rows, key=lambda r: (r["inserted_at"], r["load_id"])):
        last[r["source_file"]] = r["content_hash"]
    out = {}
    for v in sorted(versions, key=lambda v: (v["path"], v["modified_at"], v["file_id"])):
        h = hashlib.sha256(v["content"]).hexdigest()
        _, ok = _decode(v["content"])
        if last.get(v["path"]) == h:
            out[v["file_id"]] = (h, "skip")
        elif not ok:
            out[v["file_id"]] = (h, "quarantine")
        else:
            out[v["file_id"]] = (h, "load")
            last[v["path"]] = h
    return out


def _pair_parts(pair):
    parts = pair.split("-")
    return (parts[0], parts[1]) if len(parts) == 2 and all(parts) else None


def _repair(rec, base, quote):
    if not isinstance(rec, dict):
        return rec, False, False
    out = dict(rec)
    fc = not rec.get("code")
    fq = not rec.get("codein")
    if fc:
        out["code"] = base
    if fq:
        out["codein"] = quote
    return out, fc, fq


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_response_records(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = {}
    for r in spark.read.parquet(f"{folder}/api_responses.parquet").collect():
        parts = _pair_parts(r["pair"])
        if r["status"] != 200 or parts is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, (list, dict)):
            continue
        for i, rec in enumerate(_records(doc)):
            want[(r["response_id"], i)] = _repair(rec, *parts)
    got = {(r["response_id"], r["pos"]): (json.loads(r["record"]), r["filled_code"],
                                          r["filled_codein"])
           for r in queries.repair_response_records(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("code,filled", [
    (None, True), ("", True), (0, True), (False, True), ([], True), ({}, True),
    (" ", False), ("0", False), ("EUR", False), ("usd", False), (True, False), (1, False)])
def test_fill_codes_rule(spark, code, filled):
    from fxlake.functions.records import fill_codes
    # A made-up record; "absent" is tested by a record without the key.
    rec = {"bid": "1", "meta": {"seq": 1, "flags": ["a"]}, "code": code}
    df = spark.createDataFrame([(json.dumps(rec), json.dumps({"bid": "2"}))], "a STRING, b STRING")
    out = df.select(fill_codes(F.parse_json("a"), F.lit("USD"), F.lit("BRL")).alias("x"),
                    fill_codes(F.parse_json("b"), F.lit("USD"), F.lit("BRL")).alias("y")).first()
    got = json.loads(out["x"]["record"])
    assert out["x"]["filled_code"] is filled and out["x"]["filled_codein"] is True
    assert got["code"] == ("USD" if filled else code)
    assert got["codein"] == "BRL" and got["meta"] == {"seq": 1, "flags": ["a"]}
    assert json.loads(out["y"]["record"]) == {"bid": "2", "code": "USD", "codein": "BRL"}


def test_only_whole_texts_are_json(spark):
    good = {"[1, 2]": "[1,2]", ' {"a": 1}\n': '[{"a":1}]', "7": "[7]", "null": "[null]", " [ ] ": "[]",
            '[null, "5", 5, [1]]': '[null,"5",5,[1]]', '[{"a": 1, "b": 3, "a": 2}]': '[{"a":2,"b":3}]'}
    bad = ["[1] [2]", "[1]]", "1,2", "", "[1", None, "{'a': 1}", "[NaN]", "[-Infinity]", "[1,]", '{"a": 01}',
           '{"a": 1} x', "[1] /* c */", '[1], ["end of text"]']
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    found = [r[0] for r in rows.select(F.to_json(json_elements(F.col("t")))).collect()]
    assert found == [*good.values(), *[None] * len(bad)]


def test_numbered_text_file_survives_a_stop_before_the_rename(spark, tmp_path):
    path = f"{tmp_path}/_CURRENT"
    write_text_file(spark, path, "one")
    (tmp_path / "_CURRENT.abc.tmp").write_text("half")  # what a stopped write leaves
    assert read_text_file(spark, path) == "one"
    write_text_file(spark, path, "two")
    assert read_text_file(spark, path) == "two"
