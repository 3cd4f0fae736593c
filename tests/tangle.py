"""Generate a small synthetic organisation covering the edge cases that the schemas allow.

A small id space and random sponsors produce many cycles, including through house accounts. The data
has nulls in nullable columns, duplicate rows and keys, and timestamps on or one microsecond from
each boundary.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

IDS = [-3, 0, 1, 7, 21, 44, 500, 501, 502, 999, 1000, *range(1001, 1030), 2**40]
KEYS = [None, *range(5_000_000_001, 5_000_000_031)]
# The ordinals have a gap at 38, and those of 201904 and 201905 are out of order.
ORDINALS = {
    201807: 33,
    201811: 37,
    201813: 39,
    201825: 51,
    201826: 52,
    201901: 53,
    201904: 57,
    201905: 56,
    201906: 58,
    201907: 59,
    201908: 60,
    201909: 61,
}
CODES = [None, 201812, 201820, *ORDINALS]
NAMES = [
    None,
    "",
    " Ada  ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#Łucja/Ørn|名前 🙂\t",
    "nul\x00",
]
BADGES = [None, None, None, "", "Guide", "GUIDE", "Guide "]
STATUSES = [None, "Z1", "Z2", "Z2", "Z3", "Z3", "z2", "Z3 "]
AMOUNTS = [
    None,
    *map(Decimal, "0 0.10 0.50 -0.10 10 -35.25 9999999999999999.99".split()),
]
NUMBERS = [
    "",
    " ",
    "+5",
    "-5",
    "1e3",
    "٥",
    "5\n",
    "\t5",
    "1" * 18,
    "1" * 19,
    "1.5",
    "2.",
    "0.125",
]
EPOCH = datetime(2018, 2, 15, tzinfo=timezone.utc)


def generate_edge_case_tables(seed):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def pick_sponsor():
        return pick([None, 77, 9999]) if rng.random() < 0.07 else pick(IDS)

    def make_attributes(account):
        default_key = KEYS[(account or 0) % len(KEYS)]
        key = default_key if rng.random() < 0.96 else pick(KEYS)
        return (
            pick_sponsor(),
            key,
            pick(NAMES),
            pick(BADGES),
            pick(STATUSES),
            pick(AMOUNTS),
        )

    def make_timestamps(weeks):
        event_time = EPOCH + timedelta(
            weeks=rng.randrange(weeks), microseconds=pick([-1, 0, 0, 1])
        )
        delay = timedelta(days=pick([0, 0, 1, 300]), microseconds=pick([0, 1]))
        return event_time, event_time + delay

    def make_keys(campaigns):
        keys = [(code, account) for code in campaigns for account in [None, *IDS]]
        return [key for key in keys for _ in range(pick([0, *[1] * 12, 2, 3]))]

    def make_export_line():
        fields = [
            str(pick(CODES[1:4])),
            pick(["501", " 0501 ", *map(str, range(600, 640))]),
        ]
        fields += [
            "21",
            "5000000001",
            pick(NAMES[1:]),
            " Guide",
            pick(["", "Z2"]),
            " -1.5 ",
        ]
        if rng.random() < 0.5:
            fields[pick([0, 1, 2, 3, 7, 7])] = pick(NUMBERS)
        return "|".join(fields[: pick([8] * 9 + [3])])

    change_keys = [
        (pick(CODES[:3] + CODES[-5:]), pick([None, 2000, *IDS])) for _ in range(260)
    ]
    start_dates = {
        code: date(2018, 2, 15) + timedelta(35 * n) for n, code in enumerate(ORDINALS)
    }
    end_dates = {
        code: day + timedelta(pick([13, 34, 50])) for code, day in start_dates.items()
    }
    end_dates |= {201811: None, 201825: date(2017, 1, 1)}
    lines = [
        None,
        "",
        " ",
        "campaign|id",
        "campaign|||||||",
        *(make_export_line() for _ in range(300)),
    ]
    tables = {
        "accounts": with_duplicates(
            [
                (n, *key, *make_attributes(key[1]))
                for n, key in enumerate(make_keys(CODES[:-1]))
            ]
        ),
        "official_accounts": with_duplicates(
            [(n, *key, pick_sponsor()) for n, key in enumerate(make_keys(CODES))]
        ),
        "campaigns": [
            (code, n, start_dates[code], end_dates[code])
            for code, n in ORDINALS.items()
        ],
        "campaign_sales": with_duplicates(
            [(pick(KEYS), pick(CODES), pick(AMOUNTS)) for _ in range(400)]
        ),
        "account_orders": with_duplicates(
            [
                (n, *map(pick, (KEYS, CODES, BADGES, AMOUNTS)), *make_timestamps(60))
                for n in range(450)
            ]
        ),
        "account_changes": with_duplicates(
            [
                (n, pick("IIUUDd"), *key, *make_attributes(key[1]), *make_timestamps(9))
                for n, key in enumerate(change_keys)
            ]
        ),
        "account_exports": [(n, "roster.txt", line) for n, line in enumerate(lines)],
        "report_requests": [
            (
                n,
                pick([None, 9999, *IDS[::2]]),
                pick(CODES),
                pick([None, -26, -1, -1, 0, 1, 2]),
                pick([None, None, -1, 0, 1, 2, 4, 10]),
            )
            for n in range(200)
        ],
    }
    order_keys = {order[0]: order[1] for order in tables["account_orders"]}

    def pick_original_order(refund_id):
        same_key_orders = [
            order_id
            for order_id, key in order_keys.items()
            if key == order_keys.get(refund_id)
        ]
        return pick([None, 9999, rng.randrange(450), *same_key_orders])

    returns = [
        (refund_id, pick_original_order(refund_id)) for refund_id in range(20, 470)
    ]
    return tables | {"order_returns": with_duplicates(returns)}
