"""A small synthetic dataset of mostly edge cases. Its malformed payloads are intentional.

Values are low-cardinality, so ties and duplicates are common. Timestamps fall on, just before and
just after the boundaries used by the reports. The data is skewed: one session has a third of the
rows.
"""

import random
from datetime import datetime, timedelta

from tests.builders import (
    at,
    to_bytes,
    envelope,
    event,
    compute_session_key,
    to_text,
    omit_fields,
)

SESSION_IDS = ["SID-1", "SID-2", "", "a:b", "a", " SID-1"]
USER_IDS = [
    "UID-1",
    "UID-2",
    "uid-1",
    "",
    "c",
    "b:c",
    "Ünï",
    "\U0001f600",
    "\uff5e",
    "UID-3 ",
]
DEVICES = ["desktop", "mobile", "tablet", "Desktop", ""]
USER_AGENTS = [
    "Konz/52.4 (x)",
    "Konz/052",
    "Dofe/v7",
    "/9",
    "plain",
    "",
    None,
    "Dofe/7/8",
]
GEOLOCATIONS = [
    *["-0.5,0.5"] * 5,
    *(
        "90,180",
        "-90.0,-180",
        " 1.5 , -2 ",
        "-0,007",
        "90.1,0",
        "1,2,3",
        "1.,2",
        "1,2\n",
        "",
        None,
    ),
]
PAGE_URLS = [
    "https://shop.example/",
    "https://shop.example/",
    "https://shop.example/cart",
    "https://shop.example/p/1",
    "HTTPS://SHOP.EXAMPLE/",
    "",
    None,
]
REFERRERS = [
    *PAGE_URLS,
    "https://Find.example:8443/q",
    "http://find.example",
    "a://mail.example?x",
    "://",
]
PRODUCT_IDS = ["P-1", "P-2", "P-3", "p-1", "", None]
PRODUCT_NAMES = [
    None,
    "Others",
    "Café",
    "Cafe\u0301",
    *(f"Name {n}" for n in range(14)),
]
CATEGORIES = ["hardware", "software", "Hardware", "", None]
PRICES = [1.005, 1.01, 2.675, 19.99, 19.99, 0.0, -0.125, 1e-7, None]
QUANTITIES = [1, 1, 3, 0, -2, None]
AMOUNTS = [19.99, 19.99 * 3, 59.97, 0.1 + 0.2, 1.005, 0.0, -0.005, None]
ORDER_IDS = ["ORD-1", "ORD-2", "ORD-3", "", None]

DAYS = [
    "2025-02-01",
    "2025-02-20",
    "2025-02-21",
    "2025-02-27",
    "2025-03-11",
    "2025-03-16",
]
RARE_DAYS = [
    "2001-01-01",
    "2025-03-17",
    "2025-04-01",
    "2025-04-08",
    "2025-04-14",
    "2025-05-01",
]
OFFSETS = [0, 0, 1, 15, 30, 60, 61, 120]
JITTERS = [0, 0, 0, 1, -1]
FEED_START = at("2025-05-31T22:00:00")


def tables(seed: int = 0) -> dict[str, list]:
    generator = _EdgeCaseGenerator(seed)
    return {**generator.star(), **generator.feeds(), "lake_visits": generator.lake()}


class _EdgeCaseGenerator(random.Random):
    def near(self, start: datetime, minutes=OFFSETS) -> datetime:
        return start + timedelta(
            minutes=self.choice(minutes), microseconds=self.choice(JITTERS)
        )

    def time(self) -> datetime | None:
        day = self.choice([*DAYS * 4, *RARE_DAYS, None])
        return day and self.near(at(day))

    def session(self) -> dict:
        ids = self.choice(SESSION_IDS), self.choice(USER_IDS), self.choice(DEVICES)
        session_id, user_id, device = self.choice(
            [ids, ids, ("SID-0", "UID-kiosk", "tablet")]
        )
        return {
            "session_id": session_id,
            "user_id": user_id,
            "device_type": device,
            "geolocation": self.choice(GEOLOCATIONS),
            "user_agent": self.choice(USER_AGENTS),
        }

    def view(self) -> dict:
        return {
            "page_url": self.choice(PAGE_URLS),
            "referrer_url": self.choice(REFERRERS),
        }

    def item(self) -> dict:
        return {
            "product_id": self.choice(PRODUCT_IDS),
            "product_name": self.choice(PRODUCT_NAMES),
            "category": self.choice(CATEGORIES),
            "price": self.choice(PRICES),
            "quantity": self.choice(QUANTITIES),
        }

    def order(self) -> dict:
        items = [self.mostly(self.item(), None) for _ in range(self.randrange(5))]
        return {
            "order_id": self.choice(ORDER_IDS),
            "amount": self.choice(AMOUNTS),
            "currency": self.choice(["USD", "usd", None]),
            "items": self.mostly(items, None),
        }

    def event(self, timestamp) -> dict:
        event_factories = [("page_view", self.view)] * 2 + [
            ("add_item_to_cart", self.item),
            ("purchase", self.order),
        ]
        event_type, make_details = self.choice(event_factories)
        event_type = self.mostly(event_type, None, "Page_View", "signup")
        return event(
            event_type, timestamp, **{**self.mostly({}, self.order()), **make_details()}
        )

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def star(self) -> dict[str, list]:
        sessions = [
            {"session_key": compute_session_key(row), **row}
            for row in (self.session() for _ in range(60))
        ]
        keys = [row["session_key"] for row in sessions[:50]] + ["orphan"]

        def make_fact_rows(make_details, count: int) -> list[dict]:
            rows = [
                {
                    "session_key": self.choice(keys),
                    "timestamp": self.time(),
                    **make_details(),
                }
                for _ in range(count)
            ]
            return self.with_copies(rows)

        pageview_burst = [
            {
                "session_key": key,
                "timestamp": self.near(at(DAYS[1]), [14, 14.5, 15, 15.5]),
                **self.view(),
            }
            for key in keys[:3]
            for _ in range(40)
        ]
        return {
            "dw_sessions": self.with_copies(sessions),
            "dw_pageviews": make_fact_rows(self.view, 600) + pageview_burst,
            "dw_cart_adds": make_fact_rows(self.item, 300),
            "dw_purchases": make_fact_rows(self.order, 200),
        }

    def lake(self) -> list[dict]:
        def make_event(time: datetime | None) -> dict | None:
            stub = {"event": {"event_type": "page_view"}}
            return self.mostly(
                self.event(time and self.near(time)), None, {"event": None}, stub
            )

        visits = []
        for _ in range(150):
            time = self.time()
            events = [
                make_event(self.mostly(time, None)) for _ in range(self.randrange(7))
            ]
            null_fields = self.mostly(
                {}, {"session_id": None}, {"user_id": None}, {"events": None}
            )
            visits.append({**self.session(), "events": events, **null_fields})
        return self.with_copies(visits)

    def sent_event(self, time: datetime | None):
        timestamp = time and self.choice(
            [time.isoformat(), f"{time:%Y-%m-%d %H:%M:%S.%f}"]
        )
        record = self.event(
            self.mostly(timestamp, None, "2025", "2025-02-30T00:00:00", 1746000000)
        )
        payload = record["event"]
        details = record["event"]["details"]
        field = self.choice(list(details))
        mutated = {**details, field: self.choice(["12", 7, 1.5, True, [], {"a": 1}])}
        malformed_details = [
            omit_fields(details, field),
            mutated,
            mutated,
            None,
            "none",
        ]
        return self.mostly(
            record,
            payload,
            7,
            None,
            {"event": omit_fields(payload, self.choice(list(payload)))},
            *(
                {"event": {**payload, "details": variant}}
                for variant in malformed_details
            ),
        )

    def sent_visit(self, time: datetime | None, events: int = 6) -> str:
        offsets = [-61, -60, -1, 0, 10, 11]
        raw_events = [
            self.sent_event(time and self.near(time, offsets))
            for _ in range(self.randrange(events))
        ]
        visit = {
            **self.session(),
            "events": raw_events,
            **self.mostly({}, {"client": {"build": 41}}),
        }
        text = to_text(visit)
        field = self.choice(list(visit))
        malformed = [
            "",
            " ",
            "null",
            text[:-1],
            f"[{text}]",
            f"{text} EOF",
            text * 2,
            text.replace('"', "'"),
        ]
        mutated = {**visit, field: self.choice([None, 7, {}, "none"])}
        return to_text(
            self.mostly(
                text,
                self.choice(malformed),
                omit_fields(visit, field),
                mutated,
                f" {text}\t",
            )
        )

    def feeds(self) -> dict[str, list]:
        file_names = [
            "a.jsonl",
            "a.jsonl",
            "b c+d%.jsonl",
            "b.jsonl",
            "c.jsonl",
            "stray.JSONL",
            "d.jsonl.tmp",
        ]
        texts = self.with_copies([self.sent_visit(self.time()) for _ in range(150)])
        lines_by_file = {name: [] for name in file_names}
        for text in texts:
            lines_by_file[self.choice(file_names)].append(text)
        messages, requests = [], []
        for record_id in range(200):
            publish_time = self.near(
                FEED_START, [0, 1, 5, 15, 29, 30, 60, 90, 120, 121, 180, 240, 300]
            )
            text = self.sent_visit(publish_time, events=12)
            payload = self.mostly(
                text, b"\xff" + text.encode(), text.replace(", ", ",\r\n")
            )
            messages.append((record_id, publish_time, to_bytes(payload)))
            header = {
                "messageId": str(self.randrange(120)),
                "publishTime": publish_time.isoformat(),
            }
            body = envelope(
                payload, **self.mostly(header, {}, {**header, "messageId": 7})
            )
            invalid = [body[:-2], '{"ping": true}', '{"message": {"data": null}}']
            line_wrapped = body.replace("eyJ", "ey\\nJ", 1)
            not_base64 = body.replace("eyJ", "%%J", 1)
            requests.append(
                (
                    record_id,
                    self.near(publish_time),
                    self.mostly(body, *invalid, line_wrapped, not_base64),
                )
            )
        return {
            "visit_lines": [
                (name, line_number, line)
                for name, lines in lines_by_file.items()
                for line_number, line in enumerate(lines, 1)
            ],
            "topic_messages": self.with_copies(messages),
            "push_requests": requests,
        }
