"""Generate synthetic tables with data as dirty as their schemas allow.

Values are sampled from small pools so that IDs collide, timestamps tie and amounts hit every threshold. Only the keys
are kept unique, and rows that share a call ID are exact duplicates.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from claimloom.codes import REJECT_REASONS
from claimloom.sources import tables
from tests.builders import NOW, write_tables

CLAIMS_PER_MONTH = {"26S": 150, "25D": 40, "26O": 10}
CLAIM_IDS = [
    f"{month}{number:07}"
    for month, count in CLAIMS_PER_MONTH.items()
    for number in range(count)
]
DEBT_KEYS = [
    (f"ARI{number:07}", kind, sub_type)
    for number in range(110)
    for kind in ("MO", "MR")
    for sub_type in "MH"
]
FIRST_NAMES = ["Ann", "Anne", "Jan", "José", "Zoë"]
LAST_NAMES = ["Lee", "Leo", "O'Hara", "Müller", "𠮷田"]
BIRTH_DATES = [
    date(1960, 2, 29),
    date(1980, 3, 4),
    date(1980, 4, 3),
    date(1999, 12, 31),
]
EVENTS = [
    "OPEN",
    "INITIAL LETTER",
    "FOLLOW UP LETTER",
    "HOLD",
    "HOLD REMOVED",
    "STOP LETTERS",
    "WRITE-OFF",
]
PROVIDER_COUNT = 24


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(self, value, *edge_cases):
        """Return ``value`` 90% of the time, otherwise null or one of ``edge_cases``."""
        return value if self.random.random() < 0.9 else self.pick([None, *edge_cases])

    def text(self, value: str):
        return self.mostly(
            value,
            "",
            " ",
            value.lower(),
            f" {value}",
            f"{value}  ",
            f"{value}\t",
            value * 30,
        )

    def money(self):
        amount = self.pick(
            ["10", "24.99", "25", "40", "49.99", "50", "60", "100", "333.3333"]
        )
        return self.mostly(
            Decimal(amount),
            Decimal(0),
            Decimal("-25"),
            Decimal("0.0001"),
            Decimal("98765432.1"),
        )

    def day(self):
        return self.mostly(
            date(2026, 3, self.random.randint(1, 31)),
            date(2025, 3, 31),
            date(2026, 4, 1),
        )

    def moment(self) -> datetime:
        age_days = self.pick(
            [
                self.random.randint(-1, 11),
                self.random.randint(0, 11),
                self.random.randint(0, 200),
            ]
        )
        offset = self.pick(
            [timedelta(), timedelta(hours=-6), timedelta(hours=18, microseconds=-1)]
        )
        return NOW - timedelta(days=age_days) + offset

    def time(self):
        return self.mostly(
            self.moment(), datetime(2026, 7, 1), datetime(2026, 3, 8, 2, 30)
        )

    def entries(self, factory, max_size: int):
        return self.mostly(
            [self.mostly(factory()) for _ in range(self.random.randint(1, max_size))],
            [],
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def provider_number(self) -> int:
        return self.pick([0, *self.random.choices(range(PROVIDER_COUNT + 2), k=2)])

    def member(self, number: int) -> dict:
        return dict(
            meme_ck=self.mostly(number, 1),
            meme_id=50_000 + (self.mostly(number) or 1),
            first_name=self.text(self.pick(FIRST_NAMES)),
            last_name=self.text(self.pick(LAST_NAMES)),
            mid_init=self.text(self.pick("ABC")),
            birth_dt=self.mostly(self.pick(BIRTH_DATES)),
            meme_phone=self.text(f"(555) 555-01{self.random.randrange(12):02}"),
        )

    def provider(self, number: int) -> dict:
        def make_warning() -> dict:
            code = self.mostly(self.pick(["8017", "1000", "2000"]))
            return dict(
                wmds_seq_no=code, prwm_eff_dt=self.time(), prwm_term_dt=self.time()
            )

        return dict(
            prpr_id=f"P{number}",
            prpr_name=self.text(
                self.pick(["Ash & Oak <Clinic>", 'Café "Santé"', "Bell\x07 Care"])
            ),
            prpr_npi=self.text(f"N{self.mostly(number) or self.provider_number()}"),
            mctn_id=self.text(f"T{self.mostly(number) or self.provider_number()}"),
            prpr_add1=self.text("1 Main St"),
            prpr_state=self.text(self.pick(["OR", "WA"])),
            prpr_term_dt=self.day(),
            warnings=self.pick([[], self.entries(make_warning, 2)]),
        )

    def bill(self) -> dict:
        """Generate the fields shared by submissions and staged claims."""

        def make_line() -> dict:
            codes = dict(
                diag_cd=self.text("D1"), proc_cd=self.text("X1"), cdml_cur_sts="16"
            )
            return dict(
                cdml_chg_amt=self.money(),
                cdml_from_dt=self.day(),
                cdml_to_dt=self.day(),
                **codes,
            )

        def make_claim_provider() -> dict:
            number = self.provider_number()
            role = self.pick(["85", "85", "77", "DN"])
            return dict(
                clpr_type=self.text(role),
                clpr_npi=self.text(f"N{number}"),
                clpr_tax=self.text(f"T{number}"),
            )

        return dict(
            clcl_sub_type=self.text(self.pick("MH")),
            clcl_ntwk_ind=self.text(self.pick("IPO")),
            clcl_pa_acct_no=self.text("1234567"),
            meme_first_name=self.text(self.pick(FIRST_NAMES)),
            meme_last_name=self.text(self.pick(LAST_NAMES)),
            mid_init=self.text(self.pick("ABC")),
            birth_dt=self.mostly(self.pick(BIRTH_DATES)),
            lines=self.entries(make_line, 2),
            providers=self.entries(make_claim_provider, 3),
        )

    def header(self, clcl_id: str, statuses: list[str]) -> dict:
        return dict(
            clcl_id=clcl_id,
            meme_ck=self.mostly(7),
            meme_id=self.mostly(50_000 + self.random.randrange(4), 99),
            clcl_sub_type=self.text(self.pick("MH")),
            clcl_tot_chg=self.money(),
            clcl_tot_payable=self.money(),
            clcl_ntwk_ind=self.text(self.pick("IPO")),
            prpr_id=self.text(f"P{self.provider_number()}"),
            clcl_cur_sts=self.text(self.pick(statuses)),
            clcl_low_svc_dt=self.day(),
            clcl_high_svc_dt=self.day(),
            clcl_input_dt=self.time(),
        )

    def staged_claim(self, clcl_id: str) -> dict:
        null_columns = self.pick(
            [(), ("prpr_id",), ("meme_id",), ("meme_ck", "meme_id", "prpr_id")]
        )
        header = self.header(
            clcl_id, ["16"] * 20 + ["11", "12", "13", "14", "15"]
        ) | dict.fromkeys(null_columns)
        existing_reasons = self.pick(
            [None, self.entries(lambda: self.pick(list(REJECT_REASONS.values())), 3)]
        )
        return header | self.bill() | dict(reject_reasons=existing_reasons)

    def claim_line(self, clcl_id: str, line_number: int) -> dict:
        service_dates = [date(2026, 3, 1), date(2026, 3, 2)]
        return dict(
            clcl_id=clcl_id,
            cdml_seq=line_number,
            cdml_chg_amt=self.money(),
            cdml_ntwk_ind=self.text(self.pick("IPO")),
            cdml_from_dt=self.mostly(service_dates[0]),
            cdml_to_dt=self.mostly(self.pick(service_dates)),
            cdml_allow=self.pick([None, self.money()]),
            cdml_disallow=self.pick([None, self.money()]),
            cdml_disallow_excd=self.text(self.pick(["C45", "THS", "none"])),
            diag_cd=self.text(self.pick(["D1", "1:D"])),
            proc_cd=self.text(self.pick(["X1", "X2"])),
            prpr_id=self.text(f"P{self.provider_number()}"),
            cdml_cur_sts=self.text(self.pick(["01", "02", "02", "91"])),
            cdml_input_dt=self.time(),
        )

    def request(self, request_id: int) -> dict:
        def make_deduction() -> dict:
            percent = self.mostly(
                Decimal(self.pick(["0", "0.05", "12.5", "100", "100"])),
                Decimal(-5),
                Decimal(250),
            )
            return dict(
                cdml_seq=self.mostly(self.random.randint(1, 3), 0, 9),
                deduction_pcntg=percent,
            )

        header = dict(
            request_id=request_id,
            received_at=self.moment(),
            clcl_id=self.text(self.pick(CLAIM_IDS)),
        )
        return header | dict(
            excd_id=self.text(self.pick(["C45", "THS"])),
            deductions=self.entries(make_deduction, 4),
        )

    def receivable(self, key: tuple) -> dict:
        amounts = {
            name: self.money()
            for name, dtype in tables.RECEIVABLES.columns.items()
            if dtype == tables.MONEY
        }
        return dict(
            zip(tables.RECEIVABLE_KEY, key),
            acpr_create_dt=self.time(),
            acpr_payee_id=self.text(f"P{self.provider_number()}"),
            acpr_sts=self.text(self.pick("AAAAAAIV")),
            excd_id=self.text(self.pick(["C45", "THS", "PHI"])),
            clcl_id=self.text(
                self.pick([CLAIM_IDS[0], *self.random.choices(CLAIM_IDS, k=4)])
            ),
            **amounts,
        )

    def repayment(self, payment_id: int, receivable: dict) -> dict:
        ids = dict(
            clcl_id=self.text(receivable["clcl_id"] or ""),
            prpr_id=self.text(receivable["acpr_payee_id"] or ""),
        )
        amount = self.pick([self.money(), self.money(), receivable["acpr_net_amt"]])
        return dict(
            payment_id=payment_id, received_at=self.moment(), recov_amt=amount, **ids
        )

    def posting(self) -> dict:
        ref, kind, sub_type = self.pick(
            [DEBT_KEYS[0], *self.random.choices(DEBT_KEYS, k=4)]
        )
        event, reason = self.pick(
            [
                ("R", "RECOVERY"),
                ("R", "RECOVERY"),
                ("W", "SWOF"),
                ("W", "HOLD"),
                ("R", "SWOF"),
            ]
        )
        codes = dict(
            acpr_type=self.mostly(kind),
            acrh_event_type=self.text(event),
            acrh_mctr_rsn=self.text(reason),
        )
        return dict(
            acpr_ref_id=ref,
            acpr_sub_type=sub_type,
            acrh_create_dt=self.time(),
            acrh_amt=self.money(),
            **codes,
        )

    def case(self, key: tuple) -> dict:
        return dict(
            zip(tables.RECEIVABLE_KEY, key),
            acpr_create_dt=self.time(),
            status=self.text(
                self.pick(["OPEN", "OPEN", "REOPEN", "HOLD", "CLOSE", "CLOSE", "VOID"])
            ),
            updt_dtm=self.time(),
            last_ltr_dt=self.pick([None, self.time()]),
            acpr_net_amt=self.money(),
            history=self.entries(
                lambda: dict(status=self.text(self.pick(EVENTS)), updt_dtm=self.time()),
                6,
            ),
        )

    def feed_line(self, feed: str) -> str | None:
        def make_id(upper_bound: int) -> str:
            return (
                self.mostly(
                    str(self.random.randrange(upper_bound)),
                    "007",
                    " 7",
                    "-1",
                    "٣",
                    "9" * 18,
                    "9" * 19,
                )
                or ""
            )

        def make_text(value: str) -> str:
            return self.text(value) or ""

        raw_dates = [
            "1960-02-29",
            "1961-02-29",
            "1980-3-4",
            "3/4/1980",
            "03/04/30",
            "3/4/29 12:00",
            "13/1/1980",
            "3/4/198",
        ]
        names = [make_text(self.pick(FIRST_NAMES)), make_text(self.pick(LAST_NAMES))]
        dob = make_text(self.pick(raw_dates))
        fields = {
            "person": [
                make_id(300),
                *names,
                make_text("a@example.org"),
                make_text("Bea"),
                dob,
            ],
            "employee": [
                make_id(20),
                make_text(f"N{self.provider_number()}"),
                dob,
                make_text("ab12cd34"),
            ],
            "contact": [make_id(20), *names],
            "entity_address": [make_id(20), make_id(20)],
            "address": [
                make_id(20),
                make_text("1 Main St"),
                make_text('"Rear"'),
                make_text("Bend"),
                make_id(4),
            ],
            "state": [
                make_id(4),
                make_text(self.pick(["OR", "NSW"])),
                make_text("US"),
                make_text("ef56ab78"),
            ],
        }.get(feed, ["?"])
        line = ",".join(fields)
        return self.mostly(
            self.pick([line, f"{line}\r"]), "", f"{line},", f"{line}\r\r", fields[0]
        )

    def tables(self) -> dict[tables.Table, list[dict]]:
        sample = self.random.sample
        receivables = [
            self.receivable(key) for key in [DEBT_KEYS[0], *sample(DEBT_KEYS[1:], 350)]
        ]
        bills = [self.bill() for _ in range(400)]
        feeds = [
            "person",
            "employee",
            "contact",
            "entity_address",
            "address",
            "state",
        ] * 2 + ["other"]
        return {
            tables.FEED_LINES: [
                dict(
                    file_id=file_id,
                    line_no=line_no,
                    feed=feed,
                    raw_line=self.feed_line(feed),
                )
                for file_id, feed in enumerate(feeds)
                for line_no in range(1, 60)
            ],
            tables.MEMBERS: self.with_copies(
                [self.member(number) for number in range(200)]
            ),
            tables.PROVIDERS: self.with_copies(
                [self.provider(number) for number in [*range(PROVIDER_COUNT), 1, 2]]
            ),
            tables.SUBMISSIONS: self.with_copies(
                [
                    self.pick(bills)
                    | dict(submission_id=3 * n - 7, received_at=self.moment())
                    for n in range(500)
                ]
            ),
            tables.STAGED_CLAIMS: [
                self.staged_claim(clcl_id) for clcl_id in sample(CLAIM_IDS, 190)
            ],
            tables.CLAIMS: [
                self.header(clcl_id, ["01", "01", "02", "91"])
                for clcl_id in sample(CLAIM_IDS, 170)
            ],
            tables.CLAIM_LINES: [
                self.claim_line(clcl_id, line_number)
                for clcl_id in CLAIM_IDS
                for line_number in sample([1, 2, 3], self.pick([0, 1, 3]))
            ],
            tables.PAYMENT_REQUESTS: self.with_copies(
                [self.request(request_id) for request_id in range(300)]
            ),
            tables.RECEIVABLES: receivables,
            tables.RECOVERY_PAYMENTS: self.with_copies(
                [self.repayment(n, self.pick(receivables)) for n in range(300)]
            ),
            tables.LEDGER: self.with_copies([self.posting() for _ in range(400)]),
            tables.CASES: [self.case(key) for key in sample(DEBT_KEYS, 280)],
        }


def write_messy_tables(data_dir: Path, seed: int) -> str:
    return write_tables(data_dir, MessyDataGenerator(seed).tables())
