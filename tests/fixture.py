"""A small hand-written offer test that hits every bin edge and each way a row is dropped.

All ids, people and amounts are made up for the tests.
"""

import datetime as dt

from promolens.sources import OFFER_EVENTS_SCHEMA, OFFERS_SCHEMA, PROFILES_SCHEMA

OFFERS = [
    ("ob", "bogo", 10, 10, 7.0, ["email", "social"]),
    ("od", "discount", 20, 5, 10.0, ["web", "mobile"]),
    ("oi", "informational", 0, 0, 3.0, []),
]

PROFILES = [
    ("c1", 22, "F", 60000.0, 20171105),
    ("c2", 23, "M", 60001.0, 20171104),
    ("c3", 118, None, None, 20180524),
    ("c4", 60, "O", 90000.9, 20160315),
    ("c5", 61, "F", 120001.0, 20130927),
    ("c6", 35, "M", 30000.0, 20130926),
    ("c7", 17, "M", 29999.0, 20190708),
]

_R, _V, _C, _T = "offer received", "offer viewed", "offer completed", "transaction"


def _offer(key, field="offer id"):
    return {field: key}


EVENTS = [
    (1, "c1", _R, 0, _offer("ob")),
    (2, "c1", _V, 6, _offer("ob")),
    (3, "c1", _T, 24, {"amount": "12.50"}),
    (4, "c1", _C, 24, {"offer_id": "ob", "reward": "10"}),
    (5, "c2", _R, 0, _offer("od")),
    (6, "c2", _T, 12, {"amount": "25.75"}),
    (7, "c2", _C, 12, {"offer_id": "od", "reward": "5"}),
    (8, "c2", _V, 18, _offer("od")),
    (9, "c3", _R, 0, _offer("ob")),
    (10, "c3", _V, 6, _offer("ob")),
    (11, "c4", _R, 0, _offer("oi")),
    (12, "c4", _V, 72, _offer("oi")),
    (13, "c4", _T, 100, {"amount": "3.25"}),
    (14, "c5", _R, 0, _offer("ob")),
    (15, "c5", _R, 96, _offer("ob")),
    (16, "c5", _V, 100, _offer("ob")),
    (17, "c6", _V, 30, _offer("od")),
    (18, "cx", _V, 6, _offer("ob")),
    (19, "c1", _V, 30, _offer("ox")),
]


def frames(spark):
    start = dt.datetime(2019, 9, 2)
    events = [(i, p, e, t, v, start + dt.timedelta(hours=t)) for i, p, e, t, v in EVENTS]
    return (spark.createDataFrame(OFFERS, OFFERS_SCHEMA),
            spark.createDataFrame(PROFILES, PROFILES_SCHEMA),
            spark.createDataFrame(events, OFFER_EVENTS_SCHEMA))
