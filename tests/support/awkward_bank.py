"""Generate a small random bank dataset with a high rate of edge cases.

All names, passports, phones and card numbers are synthetic, and the malformed strings are
intentional. Values come from small pools to force key collisions. Timestamps lie on a five-minute
grid, plus or minus a microsecond, so they fall on and next to every boundary. One card accounts for
a third of the transactions. Only the stored dimensions and facts have key and referential integrity.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardhouse import tables as T
from cardhouse.functions.times import DAY, MINUTE, midnight
from cardhouse.operators.scd import OPEN_END_DATE

WATERMARK = datetime(2024, 2, 26)
BUSY_DAYS = [
    date(2024, 1, 15),
    date(2024, 1, 28),
    date(2024, 2, 1),
    date(2024, 2, 14),
    date(2024, 2, 15),
]
PENDING_DAYS = [
    date(2024, 2, 27),
    date(2024, 2, 28),
    date(2024, 3, 1),
    date(2024, 3, 2),
]
BOUNDARY_DAYS = [
    day + DAY * shift
    for day in (*BUSY_DAYS, *PENDING_DAYS, date(2024, 3, 28))
    for shift in (-1, 0, 1)
]

CLIENTS = [f"0{number}" for number in range(40)]
ACCOUNTS = [f"A {number}" for number in range(50)]
CARDS = [f"00 {number}" for number in range(58)] + ["00 1 ", "none"]
TERMINALS = [f"T{number}" for number in range(24)]
PASSPORTS = [f"99 {number:03}" for number in range(90)]
CITIES = ["Тверь"] * 14 + [
    "Тверь ",
    "ТВЕРЬ",
    "Омск",
    "Йошкар-Ола",
    "\U0001f3d9",
    "\uff5e",
]
ADDRESSES = [
    "ул. Лесная, 1",
    ' дом "2"; кв. 3 ',
    "этаж 1\nкасса\r\n2",
    "C:\\касса\\",
    "#" + "я" * 3000,
]
NAMES = ["Иванов", "ИВАНОВ", " Иванов", "", "Майя", "Маи\u0306я"]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-02-27 24:00:00",
    "2024-02-27 10:00:60",
    "2024-2-27 10:00:00",
    "2024-02-27",
]
INVALID_TIMESTAMPS += [
    "2024-02-27T10:00:00",
    " 2024-02-27 10:00:00",
    "2024-02-27 10:00:00.5",
    "27.02.2024 10:00:00",
]
VALID_AMOUNTS = [
    "1250,50",
    "12,5",
    "1000",
    "-40,00",
    "0.07",
    "007",
    "-0",
    "9" * 16 + ",99",
]
INVALID_AMOUNTS = [
    "1 250,50",
    "12,345",
    "1e3",
    "+5",
    "5,",
    ",5",
    " 5",
    "9" * 17,
    "NaN",
    "١٢",
    "1;2",
    '1"',
]


class EdgeCaseBankGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[T.Table, list[dict]]:
        clients = [(key, *self.client(), *self.stored_times()) for key in CLIENTS]
        accounts = [
            (key, *self.account(CLIENTS[:30]), *self.stored_times()) for key in ACCOUNTS
        ]
        cards = [(key, self.pick(ACCOUNTS[:45]), *self.stored_times()) for key in CARDS]
        cards[0] = (CARDS[0], ACCOUNTS[0], WATERMARK, WATERMARK)
        accounts[0] = (ACCOUNTS[0], None, CLIENTS[0], None, None)
        clients[0] = (CLIENTS[0], *[None] * 7, None, WATERMARK)
        terminals = [(key, *self.terminal(), *self.stored_times()) for key in TERMINALS]
        rows_by_table = {
            T.DIM_CLIENTS: clients,
            T.DIM_ACCOUNTS: accounts,
            T.DIM_CARDS: cards,
            T.DIM_TERMINALS: terminals,
            T.DIM_CARDS_HIST: self.card_history(cards),
            T.FACT_TRANSACTIONS: self.facts(),
            T.SRC_CLIENTS: self.source(clients, self.client),
            T.SRC_ACCOUNTS: self.source(
                accounts,
                lambda: self.account([*CLIENTS[:9], "new 1", "new 2", "nobody"]),
            ),
            T.SRC_CARDS: self.source(
                cards,
                lambda: (self.pick([*ACCOUNTS[:9], "new 1", "new 2", "nothing"]),),
            ),
            T.TERMINAL_FEED: self.terminal_lists(terminals),
            T.BLACKLIST_FEED: self.blacklists(),
            T.TXN_FEED: self.transaction_files(),
        }
        for records in rows_by_table.values():
            self.random.shuffle(records)
        return {
            table: [dict(zip(table.columns, row)) for row in records]
            for table, records in rows_by_table.items()
        }

    def happens(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values, null: float = 0.1):
        return None if self.happens(null) else self.random.choice(values)

    def stored_times(self) -> tuple:
        return self.pick([datetime(2020, 5, 5, 5)]), self.pick(
            [datetime(2024, 1, 9, 12), WATERMARK], null=0.4
        )

    def source_times(self) -> tuple:
        timestamps = [
            WATERMARK,
            WATERMARK + timedelta(microseconds=1),
            *map(midnight, BUSY_DAYS + PENDING_DAYS * 2),
        ]
        return self.pick(timestamps, null=0.2), self.pick(timestamps, null=0.3)

    def client(self) -> tuple:
        names = [self.pick(NAMES, null=0.3) for _ in range(3)]
        phone = self.pick(["", "+0 000", *(f"+0 {number}" for number in range(60))])
        birth_date = self.pick([date(1900, 1, 1), date(1980, 2, 29)])
        return (
            *names,
            birth_date,
            self.pick(["", *PASSPORTS]),
            self.pick(BOUNDARY_DAYS, null=0.7),
            phone,
        )

    def account(self, client_ids: list[str]) -> tuple:
        return self.pick(BOUNDARY_DAYS, null=0.7), self.pick(client_ids)

    def terminal(self) -> tuple:
        if self.happens(0.15):
            return None, None, None
        return self.pick(["POS", "ATM", "WEB"]), self.pick(CITIES), self.pick(ADDRESSES)

    def source(self, stored_rows: list[tuple], generate_values) -> list[tuple]:
        rows = []
        new_rows = [
            (key, *generate_values(), None, None)
            for key in (None, None, "new 1", "new 2", "new 3", "new 4")
        ]
        for key, *values, create_dt, update_dt in stored_rows[1:] + new_rows:
            for _ in range(self.random.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])):
                source_values = self.random.choice(
                    [
                        values,
                        values,
                        generate_values(),
                        generate_values(),
                        [None] * len(values),
                    ]
                )
                timestamps = (
                    (create_dt, update_dt) if self.happens(0.2) else self.source_times()
                )
                rows += [(key, *source_values, *timestamps)] * self.random.choice(
                    [1, 1, 2]
                )
        return rows + [
            ("disputed", *stored_rows[0][1:-1], midnight(day))
            for day in PENDING_DAYS[-2:]
        ]

    def card_history(self, cards: list[tuple]) -> list[tuple]:
        rows = [(*card, OPEN_END_DATE, True) for card in cards if self.happens(0.8)]
        for card in self.random.choices([*CARDS[:25], "gone"], k=70):
            end_date = self.random.choice(
                [*BOUNDARY_DAYS[:9], OPEN_END_DATE, OPEN_END_DATE]
            )
            version = (
                card,
                self.pick(ACCOUNTS[:5]),
                *self.stored_times(),
                end_date,
                (end_date == OPEN_END_DATE) != self.happens(0.1),
            )
            rows += [version] * self.random.choice([1, 1, 2])
        return rows

    def moment(self, days: list[date]) -> datetime:
        """Return a random timestamp, usually within two hours of midnight."""
        steps = (
            self.random.randint(-24, 24)
            if self.happens(0.7)
            else self.random.randint(0, 287)
        )
        return midnight(self.random.choice(days)) + 5 * MINUTE * steps

    def operations(self, days: list[date], count: int) -> list[tuple]:
        """Generate transactions without IDs, many in bursts of rejected attempts with decreasing amounts."""
        rows = []
        while len(rows) < count:
            card = CARDS[0] if self.happens(1 / 3) else self.pick(CARDS, null=0.03)
            timestamp = self.moment(days)
            terminal = self.pick(TERMINALS)
            burst_size = self.random.choice([1, 1, 1, 3, 4, 4, 6])
            for remaining in range(burst_size, 0, -1):
                oper_type = self.pick(
                    ["PAYMENT", "WITHDRAW"] * 12 + ["DEPOSIT", "payment"], null=0.02
                )
                result = self.pick(
                    ["SUCCESS" if remaining == 1 else "REJECT"] * 30
                    + ["REJECT", "REJECT "],
                    null=0.02,
                )
                amount = self.pick(
                    [Decimal(100 * remaining)] * 30 + [Decimal(200), Decimal("-0.01")],
                    null=0.02,
                )
                rows.append((timestamp, card, oper_type, amount, result, terminal))
                timestamp += MINUTE * self.random.choice([0, 0, 5, 5, 5, 10, 20])
        return rows

    def facts(self) -> list[tuple]:
        rows = []
        for index, (timestamp, *fields) in enumerate(
            self.operations([*BUSY_DAYS, PENDING_DAYS[0]], 1500)
        ):
            timestamp = self.pick(
                [timestamp] * 8
                + [timestamp + timedelta(microseconds=shift) for shift in (-1, 1)],
                null=0.02,
            )
            rows.append(
                (f"{index:04}", timestamp, *fields, self.pick([True, False], null=0.6))
            )
        return [
            *rows,
            (
                "old",
                datetime(1969, 12, 31, 23, 59, 59),
                CARDS[0],
                "PAYMENT",
                Decimal("9" * 16),
                "SUCCESS",
            ),
        ]

    def terminal_lists(self, stored_rows: list[tuple]) -> list[tuple]:
        state = {key: tuple(values) for key, *values, _, _ in stored_rows}
        rows = [("T1", *self.terminal(), "terminals_31022024.xlsx")]
        for day in PENDING_DAYS:
            state[f"T{day}"], state[f"T{day} blank"], state[None] = (
                self.terminal(),
                (None,) * 3,
                self.terminal(),
            )
            for key in state:
                state[key] = self.terminal() if self.happens(0.3) else state[key]
                for centre in range(self.random.choice([0, 1, 1, 1, 1, 2])):
                    values = (
                        self.terminal() if centre and self.happens(0.5) else state[key]
                    )
                    rows.append(
                        (key, *values, f"terminals_{day:%d%m%Y}_c{centre}.xlsx")
                    )
        return [*rows, ("T2", *self.terminal(), "Terminals_28022024 (2) [100%+].xlsx")]

    def blacklists(self) -> list[tuple]:
        rows = [(PASSPORTS[80], date(2024, 1, 1), "passport_blacklist.xlsx")]
        for day in [date(2024, 1, 31), date(2024, 2, 26), *PENDING_DAYS]:
            file_name = f"passport_blacklist_{day:%d%m%Y}{'.xlsx' if day in PENDING_DAYS else '.backup'}"
            earliest_date = day.replace(day=2 if day == PENDING_DAYS[1] else 1)
            entry_dates = [
                earliest_date,
                *(boundary for boundary in BOUNDARY_DAYS if boundary > earliest_date),
            ]
            passports = PASSPORTS[:40] if day in PENDING_DAYS else PASSPORTS[:20]
            rows += [
                (self.pick(passports), self.pick(entry_dates), file_name)
                for _ in range(14)
            ]
            rows += [
                (f"opens {day}", earliest_date, file_name),
                (None, date(2023, 12, 1), file_name),
            ]
        backdated = [
            (passport, date(2024, 2, 3), "passport_blacklist_27022024.xlsx")
            for passport in PASSPORTS[40:50]
        ]
        return rows + backdated

    def transaction_files(self) -> list[tuple]:
        rows = []
        for day in PENDING_DAYS:
            file_names = [
                f"transactions_{day:%d%m%Y}_c{centre}.txt" for centre in (0, 1)
            ] * 12
            file_names += [
                f"transactions_{day:%d%m%Y}.txt.tmp",
                f"transactions_{day:%Y%m%d}.txt",
                f"copy {day:%d%m%Y}.txt",
            ]
            for timestamp, card, oper_type, amount, result, terminal in self.operations(
                [day, day, day + DAY, day - DAY], 160
            ):
                trans_id = self.pick(
                    [f"n{len(rows):04}"] * 30
                    + ["0007", "again", f"n{len(rows) // 2:04}"],
                    null=0.02,
                )
                amounts = (
                    [None if amount is None else str(amount)] * 150
                    + VALID_AMOUNTS
                    + [self.pick(INVALID_AMOUNTS)] * 6
                )
                line = (
                    trans_id,
                    (
                        self.pick(INVALID_TIMESTAMPS)
                        if self.happens(0.04)
                        else str(timestamp)
                    ),
                    self.random.choice(amounts),
                    (
                        self.pick(["new 1", "new 2", "new 3", "no card"])
                        if self.happens(0.04)
                        else card
                    ),
                    oper_type,
                    result,
                    (
                        f"T{self.random.choice(PENDING_DAYS + BUSY_DAYS[:1])}"
                        if self.happens(0.04)
                        else terminal
                    ),
                )
                rows += [
                    (*line, self.random.choice(file_names))
                    for _ in range(self.random.choice([1, 1, 1, 2]))
                ]
        return rows
