"""Small synthetic raw tables in which nearly every row is malformed, duplicated or holds a boundary value."""

import random
from datetime import timedelta

from tests.support import at, line, make_subscriber

_MISSING = [None, "", " "]
_UNPARSEABLE = [*_MISSING, "n/a", "$5", "1,200.00", "NaN", "５"]
_LINE_VALUES = {
    "row_id": [*_MISSING, " 7", "7 ", "a", "A", *map(str, range(150))],
    "order_id": [*_MISSING, " SO-1", *(f"SO-{number}" for number in range(40))],
    "order_date": [
        *_MISSING,
        *(
            "2/30/2022",
            "2022-01-05",
            "1/5/22",
            "1/5/2022\n",
            " 01/05/2022 ",
            "1/1/1970",
            "2/29/2020",
            "12/31/2020",
        ),
        *(
            f"{month}/{day}/{year}"
            for year in (2021, 2022, 2024)
            for month in (1, 3, 4, 12)
            for day in (1, 2, 30)
        ),
    ],
    "country": [
        *_MISSING,
        "North Land",
        "north land",
        "North_Land",
        "Österland",
        "Österland",
    ],
    "city": [*_MISSING, "Port Town", "Port Town", "東町", "Port Town\t"],
    "region": [*_MISSING, "North", "North", " North", "South", "South"],
    "subregion": [*_MISSING, "One", "One", "Two", "Two"],
    "customer": [
        *_MISSING,
        "ACME",
        "acme",
        *(f"Firm {number}" for number in range(900)),
    ],
    "customer_id": [
        *_MISSING,
        "it's ${x}\\",
        "😀",
        "ﬀ",
        *["1000"] * 12,
        *map(str, range(20)),
    ],
    "industry": [*_MISSING, "Retail", "Retail", "Mining"],
    "segment": [None, "", "Small", "Large"],
    "product": [
        *_MISSING,
        *(
            "Chat",
            "chat",
            "Chat - Gold",
            "chat - gold ",
            "Chat -Gold",
            "Storage Analytics",
            "Refinance",
        ),
    ],
    "sales": [
        *_UNPARSEABLE,
        "1e9",
        *["0", "0.004", "-5", "99.995", "100", "1000", "\t1.2E+03\n", "+33.335", ".5"]
        * 3,
    ],
    "quantity": [
        *_UNPARSEABLE,
        *["1", "2.5", "-2.5", "9223372036854775807", "9223372036854775808"] * 4,
    ],
    "discount": [*_UNPARSEABLE, *["0", "0.2", ".33335", "5.", "-0.1"] * 5],
    "profit": [
        *_UNPARSEABLE,
        *["0", "-1000", "-1000.005", "-4000", "12.3456", "25", "-7"] * 4,
    ],
}
_SUBSCRIBER_VALUES = {
    "customerid": [
        *_MISSING,
        "s1 ",
        "S1",
        *["demo"] * 30,
        *(f"s{number}" for number in range(60)),
    ],
    "gender": [*_MISSING, "female", " Male "],
    "seniorcitizen": [*_MISSING, "1", "0", " 1"],
    "tenuremonths": [
        *_UNPARSEABLE,
        *["0", "-1", "3", "12", "12.49", "12.5", "24", "25", "48", "49"] * 3,
    ],
    "internetservice": [None, "Fiber optic", " Fiber optic", "fiber optic", "DSL"],
    "contract": [
        *_MISSING,
        *["Month-to-month"] * 6,
        "month-to-month",
        "Two year",
        " Two year",
    ],
    "paymentmethod": [None, "Card", "Card", "Card"],
    "monthlycharges": [
        *_UNPARSEABLE,
        *["34.495", "34.5", "35", "64.5", "65", "65.005", "90", "-10"] * 3,
    ],
    "totalcharges": [*_UNPARSEABLE, "999999999.99", "1e18", *["100.555", "2000"] * 5],
    "churn": [*_MISSING, "Yes", " yes ", "Yes\t", "Y", *["No"] * 5],
}
_TIMESTAMPS = [at("2024-01-01") + timedelta(days=days) for days in (0, 31, 60, 200)] + [
    at("2024-01-31T23:59:59.999999")
]
_FILES = {
    "empty.csv": "",
    "header only.csv": "\ufeffa,b\r\n",
    "ragged+100%.csv": 'a,b\n1,"x,\ny"\n\n'
    + "," * 18
    + "\n"
    + "," * 20
    + "\n"
    + "v," * 30
    + '\n \n""',
    "copy [é] 10:00.csv": 'a\r\n"say ""hi""",5" disk,back\\,"\\"\r\n\r\n"a\r\nb",NULL, \r\n',
    "original.csv": 'a\r\n"say ""hi""",5" disk,back\\,"\\"\r\n\r\n"a\r\nb",NULL, \r\n',
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_row(choices: dict[str, list]) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    lines = [
        line(**sample_row(_LINE_VALUES), loaded_at=rng.choice(_TIMESTAMPS))
        for _ in range(400)
    ]
    subscribers = [
        make_subscriber(
            **sample_row(_SUBSCRIBER_VALUES), loaded_at=rng.choice(_TIMESTAMPS)
        )
        for _ in range(150)
    ]
    updates = [
        make_subscriber(
            **sample_row(_SUBSCRIBER_VALUES),
            update_id=update_id,
            changed_at=rng.choice(_TIMESTAMPS),
        )
        for update_id in range(150)
    ]
    resent_updates = [
        row | {"update_id": 1000 + row["update_id"], "changed_at": at("2024-02-15")}
        for row in updates[:40]
    ]
    files = [
        {
            "file_name": f"{feed} {name}",
            "feed": feed,
            "landed_at": rng.choice(_TIMESTAMPS),
            "file_text": text,
        }
        for feed in ("orders", "subscribers", "misc")
        for name, text in _FILES.items()
    ]
    return {
        "raw_order_lines": lines + lines[:30],
        "raw_subscribers": subscribers + subscribers[:10],
        "subscriber_updates": updates + resent_updates + updates[:10],
        "landed_files": files,
    }
