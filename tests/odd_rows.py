"""Synthetic edge-case rows for every input table. Malformed text is intentional."""

from math import inf, nan

from orderloom import tables
from tests.records import (
    customer,
    file_lines,
    item,
    message,
    order,
    payment,
    product,
    seller,
)

_HEADER = ",".join(tables.ITEMS.columns)
_NO_LISTING, _NO_BOX = (None,) * 3, (None,) * 4
_UNIT_FEATURES = dict.fromkeys(tables.FEATURES, 1)

_CUSTOMERS = [
    customer("c"),
    customer(" c", city="Other", state="ZZ"),
    customer("c　"),
    customer("\t"),
    customer("nobody", person=None),
    *(
        customer(f"m{i}", "mover", city)
        for i, city in enumerate(["a", "a", "b", "b", "c"])
    ),
    *(customer(f"v{i}", "vague", city) for i, city in enumerate(["a", "b", None])),
    customer("\U0001f600"),
    customer("～"),
]

_PRODUCTS = [
    product("p"),
    product("p ", "games", listing=(30, 300, 2.5)),
    product("photos", listing=(1, 1, 1e30)),
    product("empty", None, _NO_LISTING, _NO_BOX),
    product("all nan", None, (nan,) * 3, (nan,) * 4),
    product("unknown light", "Unknown", box=(900, 1, 1, 1)),
    product("unknown heavy", "Unknown", box=(40000, 1, 1, 1)),
    product("unknown bare", "Unknown", _NO_LISTING, _NO_BOX),
    product("lone heavy", "anvils", box=(50000, 1, None, 1)),
    product("stray heavy", None, box=(50000, 1, 1, 1)),
    product("twin 1", "kites", (10, 100, 1), (7, 7, 7, 7)),
    product("twin 2", "kites", (10, None, 3), (7, 7, 7, 7)),
    product("twin 3", None, _NO_LISTING, (7, 7, 7, 7)),
    product("blank", " ", _NO_LISTING),
]

_ORDERS = [
    order("o"),
    order(" o", status="shipped", delivery="2024-01-10 00:00:00.000001"),
    order("o\n", handover="2024-01-03"),
    order("unpaid", delivery="2024-01-09 23:00:00"),
    order("anonymous", "nobody", purchase="2025-06-01 12:00:00"),
    order(
        "clock change", purchase="2024-03-10 01:30:00", approval="2024-03-10 02:30:00"
    ),
    order("clock back", handover="2024-11-03 01:30:00", delivery="2024-11-03 02:30:00"),
    order("halves", approval="2024-01-01 09:00:00.5", handover="2024-01-02 09:00:01.5"),
    order("backwards", handover="2023-12-30", delivery="2023-12-29"),
    order("bare", approval=None, handover=None, delivery=None),
    order("only approved", handover=None, delivery=None),
    order("skipped", status="canceled", approval=None),
    *(order(f"m{i}", f"m{i}") for i in range(5)),
    order("v0", "v0", purchase="2023-01-02"),
    order("v1", "v1", purchase="2023-01-01"),
    order("v2", "v2", purchase=None),
]

_ITEMS = [
    *[item("o")] * 40,
    item("o ", due="2030-01-01"),
    *(item("o" + " " * i, 2, product_id=f"unlisted {i}") for i in range(8)),
    item("o", 3, price=0, freight=0),
    item("o", 4, "twin 3", price=6000, freight=301),
    item("o", 5, None, " ", price=None),
    item(" ", 1),
    item("unpaid", product_id="lone heavy"),
    item("m0", product_id="twin 1"),
    item("m1"),
    item("m4", product_id="empty"),
]

_PAYMENTS = [
    payment("o", 2, "voucher", 3),
    payment("o", 2, "voucher", 3),
    payment(" o", 2, "debit_card", 9),
    payment("o", 1, None, 12, None),
    payment("o", 3, "boleto", value=5000.01),
    payment("m0", kind="voucher"),
    payment("m1", kind=""),
    payment("no such order"),
]

_FEED_TIMES = [
    "2024-03-10T02:30:00Z",
    "2024-03-10 08:00:00+05:30",
    "2024-03-10T02:00:00-00:30",
    "2024-02-29",
    "2023-02-29",
    "2024-01-01Z",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01 10:00",
    "2024-01-01 10:00:00.5",
    "2024-1-1",
    "2024-01-01 10:00:00+25:00",
    "0000-01-01",
    "٢٠٢٤-01-01",
]
_FEED = [
    *(
        message(-100 - i, f"time {i}", approval=timestamp)
        for i, timestamp in enumerate(_FEED_TIMES)
    ),
    *(
        message(-200 - i, "spellings", approval=timestamp)
        for i, timestamp in enumerate(_FEED_TIMES)
    ),
    message(-1, " o"),
    message(-2, "o", status="canceled"),
    message(-3, "bare", exported_at="2024-02-02", customer_id=" "),
    message(-4, " "),
    message(-5, None),
]

_LINES = [
    *file_lines(
        "_odd 100% a+b=c:[é].CsV",
        _HEADER,
        _HEADER,
        "",
        " ",
        'a,+1.00,"p,""1""",　s ,2024-03-10T02:30:00Z,1.005,-1.005',
        "a,1,,s,2024-03-10 02:30:00,9999999999.995,1e3",
        "a,2,p,s,2024-01-01,.5,5.",
        "a,2.5,p,s,,1,1",
        "a,99999999999999999999,p,s,,1,1",
        'a,3,p"q,s,,1,1',
        'a,3,"p"q,s,,1,1',
        'a,4,"' + 'long ""note"" ' * 5000 + '",s,,1,1',
        ",5,p,s,,1,1",
    ),
    *file_lines(
        "late.csv", "order_item_id,order_id,price", "1,a,0.01", landed_at="2024-05-02"
    ),
    *file_lines("twice.csv", "order_id,order_item_id, order_id,", "a,1,2.5,x"),
    *file_lines("broken header.csv", '"order_id,order_item_id', "a,1"),
    *file_lines("no header.csv", "", _HEADER, "a,1,p,s,,1,1"),
    *file_lines("tabs.TSV", "order_id\tnote", '"a\tb"\tx', "a", " a \tx", "a\t"),
    *file_lines("objects.json", '{" order_id ": " a"}', " ", '{"order_id": "a"}', "{}"),
    *file_lines("two on a line.json", '{"order_id": "a"} {"order_id": "b"}'),
    *file_lines("array.json", '[{"order_id": "a"}]'),
    *file_lines("null.json", "null"),
    *file_lines("blank.json", ""),
    *file_lines("csv", "no suffix"),
    *file_lines(".hidden", "x"),
    *file_lines("text.parquet", "not really Parquet"),
    *file_lines("text.csv.gz", "not really compressed"),
]

_EXTRACTS = [
    seller("wanderer", "a", extracted_at="2020-01-01"),
    seller("wanderer", "b", extracted_at="2024-03-10 02:30:00"),
    seller(" wanderer", "B", extracted_at="2024-03-10 02:30:00"),
    seller("wanderer", "a", extracted_at="2030-01-01 00:00:00.5"),
    seller("settled", "a", extracted_at="2020-01-01"),
    seller("settled", " a ", extracted_at="2030-01-01 00:00:00.5"),
    seller("blank", " ", extracted_at="2020-01-01"),
]

_PROFILES = [
    {"profile_id": -1},
    {"profile_id": -2, **_UNIT_FEATURES, "monetary": inf, "avg_shipping_delay": -inf},
    {"profile_id": -3, **_UNIT_FEATURES, "monetary": nan, "late_delivery_ratio": -0.0},
    {
        "profile_id": -4,
        **_UNIT_FEATURES,
        "avg_shipping_delay": nan,
        **dict.fromkeys(
            ["customer_state", "favorite_category", "dominant_payment_type"], ""
        ),
    },
]

_REQUEST_DEFAULTS = {"requested_at": "2024-03-01 00:00:00"}
_REQUESTS = [
    *[{"request_id": -1, **_REQUEST_DEFAULTS, "model_name": "birch", "monetary": nan}]
    * 9,
    {
        "request_id": -2,
        **_REQUEST_DEFAULTS,
        "model_name": "kmeans",
        "monetary": 1e12,
        "recency": -inf,
    },
    {"request_id": -3, **_REQUEST_DEFAULTS, "model_name": "KMEANS", **_UNIT_FEATURES},
    {"request_id": -4, **_REQUEST_DEFAULTS},
]

# Two identical centres with different labels, so every tie must be broken by the lower centre_id.
_ORIGIN_CENTRE = {"model_name": "it's tied", **dict.fromkeys(tables.SCALED_FEATURES, 0)}
_CENTRES = [
    {"centre_id": 902, "cluster_no": 0, **_ORIGIN_CENTRE},
    {"centre_id": 901, "cluster_no": 7, **_ORIGIN_CENTRE},
]

EDGE_CASE_ROWS = [
    (tables.CUSTOMERS, _CUSTOMERS),
    (
        tables.SELLERS,
        [seller("s"), seller(" s", state="CC"), seller("blank", city=" ")],
    ),
    (tables.PRODUCTS, _PRODUCTS),
    (tables.ORDERS, _ORDERS),
    (tables.ITEMS, _ITEMS),
    (tables.PAYMENTS, _PAYMENTS),
    (tables.ORDER_FEED, _FEED),
    (tables.LANDING_LINES, _LINES[::-1]),
    (tables.SELLER_EXTRACTS, _EXTRACTS),
    (tables.PROFILES, _PROFILES),
    (tables.SCORE_REQUESTS, _REQUESTS),
    (tables.SEGMENT_CENTRES, _CENTRES),
]
