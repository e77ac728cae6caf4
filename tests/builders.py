"""Small raw tables for tests, shaped like the delivery business's feeds.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

DOC = "object_id string, update_ts timestamp_ntz, doc string"
OUTBOX = "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
FEED = "fetch_ts timestamp_ntz, row_offset int, body string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def oid(x: str) -> dict:
    return {"$oid": x}


def date(text: str) -> dict:
    return {"$date": text.replace(" ", "T") + ".000Z"}


def user_doc(uid: str, name: str, login: str, at: str) -> tuple:
    return (uid, ts(at), json.dumps({"_id": oid(uid), "name": name, "login": login, "update_ts": date(at)},
                                    ensure_ascii=False))


def restaurant_doc(rid: str, name: str, at: str, menu: list[tuple]) -> tuple:
    items = [{"_id": oid(p), "name": n, "category": "Mains", "price": price} for p, n, price in menu]
    return (rid, ts(at), json.dumps({"_id": oid(rid), "name": name, "update_ts": date(at), "menu": items},
                                    ensure_ascii=False))


def order_doc(okey: str, status: str, rid: str, uid: str | None, when: str, at: str | None = None) -> tuple:
    body = {"_id": oid(okey), "date": date(when), "final_status": status, "restaurant": {"id": oid(rid)},
            "update_ts": date(at or when)}
    if uid is not None:
        body["user"] = {"id": oid(uid)}
    return (okey, ts(at or when), json.dumps(body))


def payment(event_id: int, order: str, when: str, lines: list[tuple], user_id: int = 1) -> tuple:
    pp = [{"product_id": p, "product_name": p, "price": cost, "quantity": q, "product_cost": cost,
           "bonus_payment": paid, "bonus_grant": granted} for p, q, cost, paid, granted in lines]
    value = {"user_id": user_id, "order_id": order, "order_date": when, "product_payments": pp}
    return (event_id, ts(when), "bonus_transaction", json.dumps(value))


def courier(fetch: str, offset: int, cid: str, name: str) -> tuple:
    return (ts(fetch), offset, json.dumps({"_id": cid, "name": name}, ensure_ascii=False))


def delivery(fetch: str, offset: int, did: str, order: str, cid: str, rate, tip="absent", at="2024-03-10 13:00:00") -> tuple:
    body = {"order_id": order, "delivery_id": did, "courier_id": cid, "delivery_ts": at, "rate": rate}
    if tip != "absent":
        body["tip_sum"] = tip
    return (ts(fetch), offset, json.dumps(body))


def frames(spark: SparkSession, **tables: list[tuple]) -> dict[str, DataFrame]:
    schemas = {"user_docs": DOC, "restaurant_docs": DOC, "order_docs": DOC, "bonus_outbox": OUTBOX,
               "courier_feed": FEED, "delivery_feed": FEED}
    out = {name: spark.createDataFrame(rows, schemas[name]) for name, rows in tables.items()}
    for name, schema in schemas.items():
        out.setdefault(name, spark.createDataFrame([], schema))
    return out


def write_tables(base: str, tables: dict[str, DataFrame]) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}.parquet")
    return base
