"""Generate input tables by sampling from pools of edge-case values.

All orders, reviews, products and chat turns are synthetic test data, and much of the text is
intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tillscope.sources.schemas import ORDER_TIME_COLUMNS, PRODUCT_HEADERS, SCHEMAS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    None,
    "",
    "a",
    "A",
    "a ",
    "unknown",
    'q"\\,',
    "two\nlines",
    "\N{FULLWIDTH TILDE}",
    "🧵",
]
AMOUNTS = [None, float("nan"), 0.0, -2.5, 0.1, 7.0, 19.99, 1250.0]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-05-01",
    "2024-05-01 24:00:00",
    "2024-05-01 10:00:60",
    "2024-5-1 10:00:00",
    "2024-05-01T10:00:00",
    " 2024-05-01 10:00:00",
    "2024-05-01 10:00:00\n",
    "2024-05-01 10:00:00Z",
]
LATEST_PURCHASE = datetime(2024, 12, 20, 15)
BOUNDARY_TIMESTAMPS = [
    # In the daylight saving gap and overlap of the session time zone.
    "2024-03-31 03:30:00",
    "2023-10-29 03:30:00",
    # Around the 90-day cutoff and the end of its window.
    "2024-09-20 23:59:59",
    "2024-09-21 00:00:00",
    "2024-12-19 23:59:59",
    "2024-12-20 00:00:00",
    "1969-12-31 23:59:59",
]
WORDS = [
    *"good Good BAD fine the of a never again chocolate refund ačiū товар x ½½".split(),
    *[
        "<br />",
        "<a\nb>",
        "<",
        "http://x.y/z",
        "www.",
        "http",
        "don't",
        "4x4",
        "٣",
        "!!!",
        "🙂",
    ],
    *['"', "\\", ",", "\r\n", "\r", "\t", "\x1c", "\x85", NO_BREAK_SPACE, "„quoted“"],
]
LABELS = [
    None,
    "",
    "positive",
    " POS\t",
    "1",
    f"{NO_BREAK_SPACE}Negative",
    "neg",
    "0",
    "1.0",
    "neutral",
]
PHRASES = [
    None,
    "",
    " ",
    "hi",
    " hi  there ",
    "stop.",
    "viso",
    "gero",
    "ką?",
    "a\tb",
    "x",
    "y",
    "z",
]
STOP_COMMANDS = [" STOP ", "q", "exit", f"Baigti{NO_BREAK_SPACE}", "viso gero"]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return (
        _generate_order_tables(rng)
        | _generate_review_tables(rng)
        | _generate_catalog_tables(rng)
        | _generate_chat_tables(rng)
    )


def _generate_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def random_timestamp() -> str | None:
        valid_ts = str(LATEST_PURCHASE - timedelta(hours=7 * rng.randrange(2000)))
        return choice(
            [
                valid_ts,
                valid_ts,
                valid_ts,
                valid_ts,
                choice(BOUNDARY_TIMESTAMPS),
                choice(INVALID_TIMESTAMPS),
            ]
        )

    def random_skewed_key(prefix: str, num_keys: int) -> str:
        return prefix + str(
            choice([0, rng.randrange(num_keys), rng.randrange(num_keys)])
        )

    def generate_child_rows(num_rows: int, **value_pools: list) -> list[dict]:
        rows = [
            {
                "order_id": random_skewed_key("o", 310),
                **{column: choice(pool) for column, pool in value_pools.items()},
            }
            for _ in range(num_rows)
        ]
        return rows + rows[:40]

    customers = [
        {
            "customer_id": f"c{i}",
            "customer_unique_id": random_skewed_key("p", 60) if i % 10 != 9 else None,
            "customer_zip_code_prefix": choice([None, 0, 1010, 99999]),
            "customer_city": choice(NAMES),
            "customer_state": choice(NAMES),
        }
        for i in range(120)
    ]
    orders = [
        {
            "order_id": f"o{i}",
            "customer_id": random_skewed_key("c", 125) if i % 25 != 24 else None,
            "order_status": choice(
                [None, "delivered", "delivered", "Delivered", "canceled"]
            ),
            **{column: random_timestamp() for column in ORDER_TIME_COLUMNS},
        }
        for i in range(300)
    ]
    orders[0]["order_purchase_timestamp"] = BOUNDARY_TIMESTAMPS[0]
    orders[24]["order_purchase_timestamp"] = str(LATEST_PURCHASE)
    products = [
        {column: choice(AMOUNTS) for column in SCHEMAS["shop_products"]}
        | {"product_id": f"i{i}", "product_category_name": choice(NAMES)}
        for i in range(30)
    ]
    timestamps = [random_timestamp() for _ in range(100)]
    return {
        "shop_customers": customers,
        "shop_orders": orders,
        "shop_products": products,
        "order_items": generate_child_rows(
            700,
            order_item_id=[None, 1, 2, 3],
            product_id=[None, *[random_skewed_key("i", 33) for _ in range(40)]],
            seller_id=NAMES,
            price=AMOUNTS,
            freight_value=AMOUNTS,
        ),
        "order_payments": generate_child_rows(
            450,
            payment_sequential=[None, 1, 2, 21],
            payment_type=NAMES,
            payment_installments=[None, 0, 3, 2**31 - 1],
            payment_value=AMOUNTS,
        ),
        "order_reviews": generate_child_rows(
            350,
            review_score=[None, 1, 3, 5],
            review_creation_date=timestamps,
            review_answer_timestamp=timestamps,
        ),
    }


def _generate_text(rng: random.Random) -> str | None:
    words = rng.choices(WORDS, k=rng.choice([0, 1, 3, 12, 70]))
    return (
        None
        if rng.random() < 0.05
        else "".join(w + rng.choice([" ", " ", ""]) for w in words)
    )


def _generate_review_tables(rng: random.Random) -> dict[str, list[dict]]:
    ids = [-(2**63), *range(-20, 200), 2**63 - 1]
    rows = [
        {
            "review_id": review_id,
            "review": _generate_text(rng),
            "sentiment": rng.choice(LABELS),
        }
        for review_id in ids
    ]
    for boundary_row in (rows[0], rows[-1]):
        boundary_row.update(review="good enough", sentiment="pos")
    return {"labelled_reviews": rows}


def _generate_catalog_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    product_names = [
        "Pewter Ring",
        " Pewter Ring",
        "pewter ring",
        "Žėrutis ų",
        "Etched Cup",
        'A;"b"\r\n\\',
    ]
    categories = [
        "Anklets",
        " Anklets",
        "anklets",
        "Rings",
        f"Rings{NO_BREAK_SPACE}",
        "Hidden",
        "",
        "No",
    ]

    def choose_or_blank(*values: str) -> str | None:
        return (
            choice([None, "", f" {NO_BREAK_SPACE}"])
            if rng.random() < 0.08
            else choice(values)
        )

    product_rows = [
        {column: _generate_text(rng) for column in PRODUCT_HEADERS}
        | {
            "line_no": 3 * i - 50,
            "product_code": choose_or_blank("7", " 007", *[str(rng.randrange(80))] * 6),
            "active": choose_or_blank("1", "1", " 1 ", "0", "yes"),
            "product_name": choose_or_blank(*product_names),
            "categories": choose_or_blank(",".join(rng.choices(categories, k=3))),
            "price": choose_or_blank(
                "20",
                " 60.00",
                "49.9",
                "60.01",
                "0",
                "999999999.99",
                "12,50",
                "1e2",
                "5.",
            ),
            "long_description": choose_or_blank(" text ", "a;b\nc"),
            "image_urls": choose_or_blank(
                "a/1.png", "a/1.png,b/2.png ", "plain.png", "folder/"
            ),
        }
        for i in range(250)
    ]
    comments = [
        {
            "comment_id": i,
            "product_name": choose_or_blank(*product_names, "Nothing"),
            "reviewer": choice(NAMES),
            "rating": choose_or_blank("1", " 5", "3", "4.5", "6", "five"),
            "review": _generate_text(rng),
            "review_status": choose_or_blank(
                "Approved", " Approved\t", "approved", "Pending"
            ),
        }
        for i in range(80)
    ]
    category_rows = [
        ("Anklets", "0"),
        (" Anklets ", " 1"),
        ("Rings", "1"),
        ("Rings", "1"),
        ("Hidden", None),
        ("Unused", "1"),
        (None, "1"),
        (" ", "1"),
    ]
    return {
        "catalog_products": product_rows,
        "catalog_reviews": comments,
        "catalog_categories": [
            {"category_name": n, "displayed": d} for n, d in category_rows
        ],
    }


def _generate_chat_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def random_phrase() -> str | None:
        return choice(STOP_COMMANDS if rng.random() < 0.15 else PHRASES)

    def random_array(factory) -> list | None:
        return choice([None, [], [factory()], [factory()], [factory(), factory()]])

    turn_numbers = [-65, -64, -1, 0, 1, 2, 62, 63, 64, 65, 127, 128, 2**40, 2**63 - 1]
    turn_keys = [
        (conv_id, turn)
        for conv_id in range(-3, 40)
        for turn in rng.sample(turn_numbers, choice([1, 5, 12]))
    ]
    turns = [
        {
            "conv_id": conv_id,
            "turn": turn,
            "channel": choice(["text", "voice", "voice", "file", "Text"]),
            "logged_at": datetime(2024, 3, 30, 22)
            + timedelta(minutes=rng.randrange(600)),
            "typed_text": random_phrase(),
            "messages": random_array(
                lambda: choice(
                    [
                        None,
                        {"texts": random_array(random_phrase)},
                        {"texts": random_array(random_phrase)},
                    ]
                )
            ),
        }
        for conv_id, turn in turn_keys
    ]
    segments = [
        {
            "conv_id": conv_id,
            "turn": turn,
            "segment_no": segment_no,
            "alternatives": random_array(random_phrase),
        }
        for conv_id, turn in [*turn_keys, (999, 1)]
        for segment_no in rng.sample([-1, 0, 2, 10], choice([0, 1, 1, 3]))
    ]
    return {
        "chat_turns": turns + turns[:41],
        "speech_segments": segments + segments[:41],
    }
