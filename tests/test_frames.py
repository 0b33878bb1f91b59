import json
import os
import random
import struct
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.avro import frame, record_body
from tidewater.functions.avro_bodies import body_decoder, decode_bodies
from tidewater.plans import frames as fr
from tidewater.sources.topics import read_table
from tests.avro_rows import BodyError, decode_record


def zz(n):
    n = (n << 1) ^ (n >> 63)
    out = b""
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out += bytes([b | 0x80])
        else:
            return out + bytes([b])


def test_frame_fixture(spark):
    df = spark.createDataFrame([(1234,)], "v bigint")
    got = df.select(frame(7, record_body([(F.col("v"), T.LongType())])).alias("b")).first().b
    assert bytes(got) == bytes.fromhex("00 00000007 02 A413".replace(" ", ""))


@pytest.mark.parametrize("v", [0, 1, -1, 63, -64, 64, 1234, 2**31, -(2**31), 2**63 - 1, -(2**63)])
def test_varint_matches_python_encoding(spark, v):
    df = spark.createDataFrame([(v, "é\"x", None)], "v bigint, s string, n bigint")
    body = df.select(
        record_body([(F.col("v"), T.LongType()), (F.col("s"), T.StringType()), (F.col("n"), T.LongType())]).alias("b")
    ).first().b
    s = "é\"x".encode()
    assert bytes(body) == b"\x02" + zz(v) + b"\x02" + zz(len(s)) + s + b"\x00"


def _brute_force_decode(messages, registry, topic):
    reg = {r.schema_id: (r.subject, r.schema_text) for r in registry}
    rows = {}
    for m in messages:
        if m.topic != topic or m.msg_value is None:
            continue
        parts = {}
        ok = True
        for part, raw in (("value", m.msg_value), ("key", m.msg_key)):
            if raw is None:
                parts[part] = None
                continue
            raw = bytes(raw)
            if len(raw) < 5 or raw[0] != 0:
                ok = False
                break
            sid = struct.unpack(">I", raw[1:5])[0]
            if sid not in reg or reg[sid][0] != f"{topic}-{part}":
                ok = False
                break
            try:
                parts[part] = (sid, decode_record(raw[5:], reg[sid][1]))
            except ValueError:
                ok = False
                break
        if ok:
            rows[(m.msg_partition, m.msg_offset)] = parts
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoders_agree_with_row_by_row_decode(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    messages = read_table(spark, d, "topic_messages").collect()
    registry = read_table(spark, d, "wire_schemas").collect()
    want_items = _brute_force_decode(messages, registry, "catalog.items")
    got_items = {(r.msg_partition, r.msg_offset): r for r in fr.decode_item_frames_job(spark, d).collect()}
    assert set(got_items) == set(want_items)
    for k, parts in want_items.items():
        r = got_items[k]
        sid, val = parts["value"]
        assert r.schema_id == sid
        assert r.id == (parts["key"][1]["id"] if parts["key"] else None)
        assert (r.price, r.name, r.description, r.brand_id, r.tax_status_id) == (
            val["price"], val["name"], val["description"], val["brand_id"], val.get("tax_status_id"),
        )
    want_carts = _brute_force_decode(messages, registry, "carts.actions")
    got_carts = {(r.msg_partition, r.msg_offset): r for r in fr.decode_cart_frames_job(spark, d).collect()}
    assert set(got_carts) == set(want_carts)
    rejects = fr.frame_rejects_job(spark, d).collect()
    live = sum(1 for m in messages if m.msg_value is not None)
    assert len(rejects) + len(got_items) + len(got_carts) == live
    assert {r.reason for r in rejects} <= {"short", "magic", "schema", "body"}


def test_encode_then_decode_round_trip(spark, sf001):
    enc = fr.encode_cart_frames_job(spark, sf001).collect()
    registry = {r.schema_id: r.schema_text for r in read_table(spark, sf001, "wire_schemas").collect()}
    assert enc
    for r in enc:
        k, v = bytes(r.msg_key), bytes(r.msg_value)
        assert struct.unpack(">I", k[1:5])[0] == 104 and struct.unpack(">I", v[1:5])[0] == 105
        assert decode_record(k[5:], registry[104]) == {"cart_id": r.cart_id}
        assert decode_record(v[5:], registry[105]) == {"item_id": r.item_id, "action": r.action}


def test_cart_state_from_frames_matches_decoded(spark, sf001):
    got = sorted((tuple(r) for r in fr.cart_state_from_frames_job(spark, sf001).collect()), key=repr)
    rows = fr.decode_cart_frames_job(spark, sf001).collect()
    tot = {}
    for r in rows:
        w = 1 if r.action == "ADD" else -1 if r.action == "REMOVE" else 0
        if w:
            tot[(r.cart_id, r.item_id)] = tot.get((r.cart_id, r.item_id), 0) + w
    want = sorted(((c, i, q) for (c, i), q in tot.items() if q > 0), key=repr)
    assert got == want


def test_decimal_decode():
    schema = '{"type":"record","name":"r","fields":[{"name":"p","type":["null",{"type":"bytes","logicalType":"decimal","precision":10,"scale":2}]}]}'
    body = b"\x02" + zz(2) + (-1999).to_bytes(2, "big", signed=True)
    assert decode_record(body, schema) == {"p": Decimal("-19.99")}


@pytest.mark.parametrize("kind, number, good", [("long", (1 << 63) - 1, True), ("long", 1 << 64, False), ("int", 1 << 31, False), ("int", -(1 << 31), True)])
def test_numbers_outside_their_type_are_rejected(spark, kind, number, good):
    value, body = (number << 1) ^ (number >> 127), b""
    while True:
        body += bytes([value & 0x7F | (0x80 if value > 0x7F else 0)])
        value >>= 7
        if not value:
            break
    schema = '{"type": "record", "name": "r", "fields": [{"name": "n", "type": "%s"}]}' % kind
    decode = body_decoder(T.StructType([T.StructField("n", T.LongType())]))
    row = spark.createDataFrame([(bytearray(body), schema)], "b binary, s string").select(decode("b", "s").alias("d")).first()["d"]
    assert (row["_ok"], row["n"]) == (good, number if good else None)


def test_random_and_damaged_bodies_decode_as_row_by_row():
    """Bodies made up for the test: whole, cut off, with changed bytes, and plain noise."""
    rng = random.Random(5)
    decimal = {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}
    kinds = {"n": "long", "i": "int", "s": "string", "b": "bytes", "t": "boolean", "d": "double", "p": decimal}
    columns = {"n": T.LongType(), "i": T.IntegerType(), "s": T.StringType(), "b": T.BinaryType(), "t": T.BooleanType(), "d": T.DoubleType(), "p": T.DecimalType(10, 2)}
    every = [{"name": name, "type": ["null", kind]} for name, kind in kinds.items()]
    schemas = [every, every[:3], [{"name": name, "type": kind} for name, kind in kinds.items()], [{"name": "s", "type": ["string", "null", "string"]}]]
    schemas = [json.dumps({"type": "record", "name": "r", "fields": fields}) for fields in schemas] + ["{}", "no schema"]

    def value(name):
        text = rng.choice(["", "word", "äöü €", "x" * 200]).encode()
        number = rng.choice([0, -1, 5, rng.getrandbits(31), -rng.getrandbits(33), 10**10 - 1, 10**10])
        amount = number.to_bytes(rng.choice([6, 8, 16, 20]), "big", signed=True)
        return {
            "n": zz(rng.choice([number, 2**63 - 1, -(2**63)])), "i": zz(number), "s": zz(len(text)) + text, "b": zz(len(text)) + text,
            "t": bytes([rng.choice([0, 1, 1, 2])]), "d": struct.pack("<d", rng.random()), "p": zz(len(amount)) + amount,
        }[name]

    bodies, texts = [None, b"", b""], [schemas[0], None, schemas[0]]
    for _ in range(6000):
        text = rng.choice(schemas)
        fields = json.loads(text).get("fields", []) if text.startswith("{") else []
        body = bytearray()
        for f in fields:
            present = rng.random() < 0.8
            if isinstance(f["type"], list):
                body += zz(f["type"].index("null") ^ 1) if present else zz(f["type"].index("null"))
            body += value(f["name"]) if present or not isinstance(f["type"], list) else b""
        damage = rng.random()
        if damage < 0.15:
            body = body[: rng.randrange(len(body) + 1)]
        elif damage < 0.4 and body:
            body[rng.randrange(len(body))] = rng.randrange(256)
        elif damage < 0.5:
            body = rng.randbytes(rng.randrange(30))
        bodies.append(bytes(body))
        texts.append(text)
    target = T.StructType([T.StructField(name, kind) for name, kind in columns.items()])
    nothing = dict.fromkeys(columns)
    want = []
    for body, text in zip(bodies, texts):
        try:
            if body is None or text is None:
                raise BodyError
            want.append({"_ok": True} | nothing | decode_record(body, text))
        except (ValueError, KeyError):
            want.append({"_ok": False} | nothing)
    got = decode_bodies(pa.array(bodies, pa.binary())[1:], pa.array(texts)[1:], target).to_pylist()
    assert 1000 < sum(r["_ok"] for r in want) < 5000
    assert [repr(r) for r in got] == [repr(r) for r in want[1:]]
    assert decode_bodies(pa.array([], pa.binary()), pa.array([], pa.string()), target).to_pylist() == []
