"""Generate small source tables with a high rate of data quality issues and edge cases.

All names, addresses and corrupted JSON are synthetic. The tables satisfy only the constraints that the real
sources guarantee: required columns are non-null, keys are unique, and tied versions are exact duplicates.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    "",
    " ",
    "NA",
    "Alpha",
    "alpha",
    " Alpha ",
    'say "a", b',
    "two\nlines",
    "a\r\nb",
    "tab\t\\",
    "Été 🚧",
    "{}",
]
DOMAINS = ["a.example", "b.example", "c.example", "A.example", " a.example", ""]
EMAIL_ADDRESSES = [
    "ann@a.example",
    "bob@b.example",
    "cy@c.example",
    "Ann@a.example ",
    "no-at",
    "x@y@ B.example",
    "",
    " ",
]
IDENTIFIERS = [
    *(f"CORE-{number}" for number in range(12)),
    "core-1",
    " CORE-2",
    "",
    "7",
    "true",
]
TIMESTAMPS = [
    "2025-03-09",
    "2025-03-09T23:30:00.000-05:00",
    "2025-03-10T06:15:00Z",
    "2025-03-10T00:10+05:30",
    "2025-03-10T09:00:00.5+0100",
    "2025-03-10T09:00:00",
    "2025-09-28T02:30:00Z",
    "2025-02-30",
    "2025-03-10T25:00:00Z",
    "soon",
    "",
]
WEBSITE_URLS = [
    "HTTPS://www.A.example/x",
    " b.example:80",
    "http://www.www.a.example",
    "sub.c.example",
    "https://",
    "#",
]
INVOICE_NUMBERS = [
    "INV-1",
    "INV-001",
    " INV-4 ",
    "INV-70000",
    "INV-999999999",
    "inv-2",
    "A-B-3",
    "A-B-9",
    "-5",
    "9",
    "X-",
]
CRM_OBJECT_NAMES = ["Company", "Person", "company", "Company"]
STATES = ["triage", "backlog", "started", "started", "completed", "canceled", None]
PAGE_IDS = [*(f"page-{number}" for number in range(14)), "", 7]


class MessyTables:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def all(self):
        names = """time_entries time_names issues attachments lookups subscription_history billing_objects record_values
                   id_sheets contracts page_responses workflow_exports"""
        tables = {name: getattr(self, name)() for name in names.split()}
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }

    def chance(self, probability):
        return self.random.random() < probability

    def maybe(self, value, null_rate=0.08):
        return None if self.chance(null_rate) else value

    def pick(self, values, null_rate=0.08):
        return self.maybe(self.random.choice(values), null_rate)

    def several(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def moment(self):
        day = self.random.choice(
            [date(2025, 6, 30), date(2025, 6, 1), date(2025, 3, 9), date(2024, 9, 29)]
        )
        hours = self.random.choice([0, 0, 2.5, 4.5, 23.99]) + 24 * self.random.choice(
            [0, 0, -1, 1, -8, -31, -45]
        )
        return datetime(day.year, day.month, day.day) + timedelta(hours=hours)

    def deleted(self):
        return self.pick([False] * 7 + [True])

    def with_copies(self, rows, *key_columns):
        unique_rows = list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
        return unique_rows + self.random.choices(unique_rows, k=len(unique_rows) // 8)

    def bent(self, value, probability=0.04):
        """Recursively corrupt a value by randomly dropping fields or substituting values of the wrong type."""
        if self.chance(probability):
            return self.random.choice(
                [None, 7, True, "", [], {}, [value], {"id": value}, json.dumps(value)]
            )
        if isinstance(value, dict):
            return {
                key: self.bent(item, probability)
                for key, item in value.items()
                if not self.chance(probability)
            }
        return (
            [self.bent(item, probability) for item in value]
            if isinstance(value, list)
            else value
        )

    def text_of(self, value, probability=0.04):
        """Serialize a value to JSON that is sometimes malformed (e.g. truncated or with trailing data) or null."""
        text = json.dumps(
            self.bent(value, probability),
            ensure_ascii=False,
            indent=self.pick([1], 0.8),
        )
        malformed = [
            text[:-1],
            text + " x",
            text + text,
            f"{text},{text}",
            text + "]",
            text.replace('"', "'"),
            "",
            None,
        ]
        return self.random.choice(malformed) if self.chance(0.1) else text

    def version(self):
        return {
            "updated_at": self.maybe(self.moment()),
            "_fivetran_deleted": self.deleted(),
            "_fivetran_synced": self.moment(),
        }

    def time_entries(self):
        rows = [
            {
                "id": self.random.randrange(120),
                "client_id": self.pick(range(7)),
                "task_id": self.pick(range(7)),
                "user_id": self.pick(range(3)),
                "spent_date": self.maybe(self.moment().date()),
                "rounded_hours": self.pick([0.0, 0.25, 1.0, 1.0, -1.0, 4096.5]),
                "notes": self.pick(TEXTS),
                "external_reference": self.text_of(
                    {"id": self.pick([*IDENTIFIERS, "CORE-99", "core-3 ", 7])}
                ),
                **self.version(),
            }
            for _ in range(400)
        ]
        return self.with_copies(rows, "id", "_fivetran_synced")

    def time_names(self):
        kinds = ["client", "task", "client", "task", "other"]
        rows = [
            {
                "id": self.random.randrange(6),
                "kind": self.pick(kinds, 0),
                "name": self.pick(TEXTS),
                **self.version(),
            }
            for _ in range(40)
        ]
        return self.with_copies(rows, "id", "kind", "_fivetran_synced")

    def issues(self):
        return [
            {
                "id": issue_id,
                "identifier": self.pick(IDENTIFIERS, 0.7),
                "title": self.pick(TEXTS),
                "description": self.pick(TEXTS),
                "url": self.maybe(f"https://tracker.example/{issue_id}"),
                "team_id": self.pick([100, 100, 101, 102, 110]),
                "state_id": self.pick(range(110, 118)),
                "cycle_id": self.pick(range(120, 130)),
                "project_id": self.pick(range(6)),
                "parent_id": self.pick(
                    [
                        issue_id + offset
                        for offset in (-1, -1, -1, -1, -2, -3, 0, 1, 4, 9)
                    ]
                ),
                "estimate": self.pick([0.0, 0.5, 1.0, 3.0, 8.0, -2.0]),
                "priority_label": self.pick(["High", "high", "Low"]),
                "due_date": self.maybe(self.moment().date(), 0.3),
                "created_at": self.moment(),
                "started_at": self.maybe(self.moment(), 0.3),
                "completed_at": self.maybe(
                    self.moment() + timedelta(microseconds=self.random.randrange(3)),
                    0.3,
                ),
                "_fivetran_deleted": self.deleted(),
            }
            for issue_id in range(160)
        ]

    def attachments(self):
        return [
            {
                "id": attachment_id,
                "issue_id": self.pick(range(130, 165)),
                "url": self.maybe(f"https://chat.example/{attachment_id}"),
                "source_type": self.pick(["slack", "slack", "Slack", "code"]),
                "created_at": self.pick(
                    [datetime(2025, 1, 1), datetime(2025, 1, 2)], 0.3
                ),
                "_fivetran_deleted": self.deleted(),
            }
            for attachment_id in range(200)
        ]

    def lookups(self):
        def make_lookup_rows(kind, first_id, rows):
            return [
                {"id": first_id + offset, "kind": kind, **row}
                for offset, row in enumerate(rows)
            ]

        def make_cycle():
            start = self.moment()
            end = start + timedelta(days=self.random.choice([-2, 0, 14, 14, 40]))
            cycle_number = self.pick(range(4), 0.2)
            return {
                "cycle_number": cycle_number,
                "starts_at": self.maybe(start),
                "ends_at": self.maybe(end),
            }

        points = ["20", 3, "007", "1234567890", "lots", "5\n", "٣", "0"]
        return [
            *make_lookup_rows(
                "crm_object", 1, [{"singular_noun": noun} for noun in CRM_OBJECT_NAMES]
            ),
            *make_lookup_rows(
                "team", 100, [{"team_key": key} for key in ("CORE", "CORE", None)]
            ),
            *make_lookup_rows(
                "workflow_state",
                110,
                [
                    {"state_name": self.pick(TEXTS), "state_type": kind}
                    for kind in STATES
                ],
            ),
            *make_lookup_rows("cycle", 120, [make_cycle() for _ in range(9)]),
            *make_lookup_rows(
                "price",
                130,
                [{"product_id": self.pick(range(150, 159))} for _ in range(12)],
            ),
            *make_lookup_rows(
                "product",
                150,
                [
                    {"metadata": self.text_of({"monthly_points": value})}
                    for value in points
                ],
            ),
        ]

    def subscription_history(self):
        def make_version():
            start = self.moment()
            return {
                "id": self.random.randrange(40),
                "customer_id": self.pick(range(21)),
                "status": self.pick(
                    ["active"] * 6 + ["Active", "past_due", "canceled"]
                ),
                "created": self.pick(
                    [datetime(2024, 1, 1)] * 4 + [datetime(2024, 1, 2)]
                ),
                "current_period_start": self.maybe(start),
                "current_period_end": self.maybe(
                    start + timedelta(days=self.random.choice([-1, 0, 29, 365, 365]))
                ),
                "_fivetran_start": self.moment()
                + timedelta(minutes=self.random.randrange(4)),
                "_fivetran_synced": self.moment(),
            }

        hot_key_rows = [
            {
                **make_version(),
                "id": 40,
                "_fivetran_start": datetime(2025, 2, 1) + timedelta(minutes=11 * step),
            }
            for step in range(60)
        ]
        return self.with_copies(
            [make_version() for _ in range(200)] + hot_key_rows, "id", "_fivetran_start"
        )

    def billing_objects(self):
        emails = [
            *EMAIL_ADDRESSES[:3] * 3,
            *EMAIL_ADDRESSES,
            "BOB@b.example",
            "new@d.example",
        ]
        customers = [
            {"id": customer_id, "kind": "customer", "email": self.pick(emails)}
            for customer_id in range(20)
        ]
        return customers + [
            {
                "id": item_id,
                "kind": "subscription_item",
                "subscription_id": self.pick(range(43)),
                "plan_id": self.pick(range(130, 143)),
            }
            for item_id in range(20, 90)
        ]

    def record_values(self):
        element_factories = {
            "email_addresses": lambda: {
                "email_address": self.pick(EMAIL_ADDRESSES),
                "email_domain": self.pick(DOMAINS),
            },
            "domains": lambda: {"domain": self.pick(DOMAINS)},
            "name": lambda: {"value": self.pick(TEXTS), "first_name": self.pick(TEXTS)},
            "job_title": lambda: {"value": self.pick(TEXTS), "domain": "z.example"},
        }
        rows = [
            {
                "record_id": self.random.randrange(30),
                "record_object_id": self.pick([1, 1, 1, 2, 3, 4, 100]),
                "name": name,
                "value": self.text_of(self.several(element_factories[name], 2)),
            }
            for name in self.random.choices(
                list(element_factories), [2, 4, 3, 1], k=110
            )
        ]
        shared_domain_rows = [
            {
                "record_id": self.random.randrange(100, 200),
                "name": "domains",
                "value": json.dumps(
                    [{"domain": f"{self.random.randrange(70)}.example"}]
                ),
            }
            for _ in range(120)
        ]
        return rows + shared_domain_rows + rows[:8]

    def id_sheets(self):
        return [
            {
                "row_id": row_id,
                "sheet": self.pick(["company_ids", "company_ids", "project_ids"], 0),
                "attio_company_id": self.pick(range(32)),
                "linear_customer_id": self.pick(range(14)),
                "linear_project_id": self.pick(range(7)),
            }
            for row_id in range(45)
        ]

    def contracts(self):
        def random_date(years):
            month_start = date(self.random.choice(years), self.random.randint(1, 12), 1)
            return month_start + timedelta(
                days=self.random.choice([-1, -1, -2, -3, 0, 14])
            )

        amounts = [
            "0.00",
            "0.01",
            "0.05",
            "300.00",
            "102.91",
            "-77.77",
            "9999999999999999.99",
            "-0.03",
        ]
        return [
            {
                "contract_id": contract_id,
                "customer_id": self.pick(range(21)),
                "start_date": self.maybe(random_date([2023, 2024, 2025]), 0.03),
                "end_date": self.maybe(random_date([2024, 2025, 2025, 2029]), 0.03),
                "total_amount": self.pick(
                    [
                        *map(Decimal, amounts),
                        Decimal(self.random.randrange(10**6)) / 100,
                    ],
                    0.03,
                ),
            }
            for contract_id in range(300)
        ]

    def page(self, page_set):
        def make_text_property(kind, texts):
            return {
                "type": kind,
                kind: self.several(lambda: {"plain_text": self.pick(texts)}, 2),
            }

        def make_property(kind, values):
            return {"type": kind, kind: self.pick(values)}

        def make_image():
            return self.pick(
                [
                    {"type": "external", "external": {"url": self.pick(TEXTS[:4])}},
                    {"type": "file"},
                ],
                0.2,
            )

        properties = {
            "books": {
                "Name": make_text_property("title", TEXTS[:4]),
                "bookTitle": {
                    **make_text_property("title", TEXTS),
                    **make_text_property("rich_text", TEXTS[:4]),
                },
                "remoteImageUrl": make_property("url", TEXTS),
            },
            "companies": {
                "Company Name": make_text_property("title", TEXTS),
                "Website": make_property("url", WEBSITE_URLS),
                "ID": make_property("unique_id", [{"number": 100000}, {"number": 7}]),
            },
            "invoices": {
                "Invoice Number": make_text_property("title", INVOICE_NUMBERS)
            },
            "contacts": {
                "Primary Email": make_property("email", EMAIL_ADDRESSES),
                "Secondary Email": make_property("email", EMAIL_ADDRESSES),
            },
            "meetings": {
                "Google Calendar Event ID": make_text_property("rich_text", TEXTS),
                "Date": make_property(
                    "date",
                    [{"start": self.pick(TIMESTAMPS), "end": self.pick(TIMESTAMPS)}],
                ),
            },
            "tasks": {
                "Issue Identifier": make_text_property("rich_text", IDENTIFIERS),
                "Issue ID": make_text_property(
                    "rich_text", ["1", "2", "3", "4", "01", " 1", "", "999"]
                ),
            },
        }[page_set]
        extra_name = self.random.choice(["Notes", "notes", "a.b", "Café `x`"])
        properties[extra_name] = self.pick(
            [
                make_property("checkbox", [False]),
                make_property("number", [0]),
                make_text_property("rich_text", TEXTS),
            ]
        )
        metadata = {
            "id": self.pick(PAGE_IDS),
            "last_edited_time": self.pick(TIMESTAMPS),
        }
        return {
            **metadata,
            "cover": make_image(),
            "icon": make_image(),
            "properties": properties,
        }

    def page_responses(self):
        def make_query_response():
            page_set = self.random.choice(
                [
                    "books",
                    "books",
                    "companies",
                    "invoices",
                    "contacts",
                    "meetings",
                    "tasks",
                ]
            )
            cursor = self.random.randrange(4)
            body = {
                "results": self.several(lambda: self.page(page_set), 5),
                "next_cursor": self.pick([str(cursor + 1)] * 4 + ["1"]),
                "has_more": self.pick([True] * 8 + [False, "true"]),
            }
            pagination = {
                "pull_id": self.pick(range(16)),
                "start_cursor": str(cursor) if cursor else None,
            }
            return {
                "request": "query",
                "page_set": page_set,
                **pagination,
                "body": self.text_of(body, 0.02),
            }

        def make_page_response():
            page_id = self.maybe(str(self.random.choice(PAGE_IDS[1:])))
            request = self.random.choice(["set_title", "set_cover", "get_page"])
            body = self.text_of(self.page("books"))
            return {
                "request": request,
                "page_set": "books",
                "page_id": page_id,
                "body": body,
            }

        return [
            {
                "response_id": response_id,
                "http_status": self.pick([200] * 12 + [404, 429, 429, 500, 302]),
                "received_at": datetime(2025, 9, 28, 2)
                + timedelta(minutes=2.5 * self.random.randrange(24)),
                **(make_query_response() if response_id % 2 else make_page_response()),
            }
            for response_id in range(360)
        ]

    def workflow_exports(self):
        def make_node(index):
            return {
                "id": self.pick([index, index, str(index), 0]),
                "parent_id": (
                    self.pick([index - 1] * 5 + [0, index + 1, ""]) if index else None
                ),
                "root_id": self.pick([0, "0", 100000, "", {"id": 1}], 0.4),
                "app": self.pick(["mail", "Mail", "chat", ""]),
                "params": {"root_id": "inner", "app": "inner"},
            }

        def make_workflow():
            nodes = [
                make_node(index)
                for index in range(self.random.choice([0, 1, 3, 3, 12]))
            ]
            self.random.shuffle(nodes)
            nodes_by_key = dict(
                zip(map(str, self.random.sample(range(200), len(nodes))), nodes)
            )
            return {
                "id": self.pick([1, "1", 2, 3, 4]),
                "title": self.pick(TEXTS[:2]),
                "status": self.pick(["on", "On"]),
                "nodes": nodes if self.chance(0.3) else nodes_by_key,
            }

        return [
            {
                "export_id": export_id,
                "account_id": self.random.randrange(6),
                "exported_at": datetime(2025, 1, 1)
                + timedelta(minutes=25 * self.random.randrange(8)),
                "body": self.text_of({"zaps": self.several(make_workflow, 5)}),
            }
            for export_id in range(50)
        ]
