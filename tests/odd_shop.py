"""Generate small raw tables that satisfy the source contracts while covering as many edge cases as possible.

All values, including the personal data and the malformed log lines, are synthetic. They are sampled
from small pools so that ties, duplicates and exact boundary values are common.
Any row may be loaded long before or after its event time, and any unconstrained column may be null.
"""

import json
import random
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.support import to_epoch_millis
from tillhouse.days import DEFAULT_BUSINESS_DATE, add_days
from tillhouse.sources import schemas
from tillhouse.storage.table import Table

DAYS = [
    add_days(DEFAULT_BUSINESS_DATE, offset)
    for offset in (-30, -29, -14, -8, -7, -6, -2, -1, 0, 1)
]
SNAPSHOT_DAYS = [day.strftime("%Y%m%d") for day in DAYS[-3:]]
BOUNDARY_TIMES = [
    time(0),
    time(0, 15),
    time(0, 29, 59, 999_000),
    time(0, 30),
    time(1),
    time(23, 45),
    time(23, 59, 59, 999_000),
]

TEXTS = ["a", "A", "a ", "", "é", "～", "\U0002000b"]
NAMES = ["Ann", " Bo", "", "éx", "\U0002000b苓"]
PHONES = [
    "13800000000",
    "19900000000",
    "15400000000",
    "1380000000",
    "13800000000\n",
    " 13800000000",
    "",
]
EMAILS = [
    "a_b@Mail.example",
    "a@b.c.example",
    "a@example",
    "a@b@c.example",
    "a@b.example\n",
    "a.b@c.example",
    "",
]
PAGES = [
    "home",
    "good_detail",
    "good_detail",
    "cart",
    "order_placed",
    "payment",
    "register",
    "Home",
    "search",
]
INVALID_NUMBERS = ["guest", "", " 1", 1.5, True, [1], "1" * 25]
MALFORMED_LOG_LINES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "gateway error",
    '{"page":null}',
    '{"page":[]}',
    '{"page":"home"}',
]
CODES = ["1101", "1102", "3101", "3102", "3103", "3201", "3202", "3203", "3301"]
BASE_TABLE_SIZES = {
    "base_dic": 40,
    "base_region": 3,
    "base_province": 5,
    "base_category1": 3,
    "base_category2": 4,
    "base_category3": 5,
    "base_trademark": 4,
    "spu_info": 4,
    "activity_info": 4,
    "activity_rule": 20,
    "coupon_info": 20,
    "promotion_pos": 3,
    "promotion_refer": 3,
    "date_info": 14,
}

USERS, SKUS, ORDERS, LINES = 60, 12, 150, 400


def generate_edge_case_tables(
    seed: int, null_share: float = 0.15
) -> dict[Table, list[dict]]:
    """Generate rows for every raw table."""
    return _EdgeCaseGenerator(random.Random(seed), null_share).tables()


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random, null_share: float) -> None:
        self.chance = rng
        self.null_share = null_share

    def tables(self) -> dict[Table, list[dict]]:
        user_id_gen = self.id_up_to(USERS + 3)
        sku_id_gen = self.id_up_to(SKUS + 2)
        order_id_gen = self.id_up_to(ORDERS + 5)
        repeat_user_id_gen = self.one_of([1, 2, 3, *range(1, USERS + 4, 3)])
        ds_gen = self.load_day
        users = self.rows(
            schemas.USER_INFO,
            (
                {"id": i, "ds": ds}
                for i in range(1, USERS + 1)
                for ds in sorted({ds_gen() for _ in range(i % 4 + 1)})
            ),
            filled=["create_time"],
            name=self.one_of(NAMES),
            phone_num=self.one_of(PHONES),
            email=self.one_of(EMAILS),
        )
        statuses = self.rows(
            schemas.ORDER_STATUS_LOG,
            self.numbered(250),
            filled=["order_id", "create_time"],
            order_id=order_id_gen,
            order_status=self.one_of(["1001", "1004", "1004", "1005"]),
        )
        attributes = self.rows(
            schemas.SKU_ATTR_VALUE,
            ({"ds": ds} for ds in SNAPSHOT_DAYS for _ in range(50)),
            filled=["sku_id", "kind"],
            sku_id=sku_id_gen,
            kind=self.one_of(["attr", "sale_attr"]),
            attr_id=self.id_up_to(2),
            value_id=self.id_up_to(1),
        )
        orders = self.rows(
            schemas.ORDER_INFO,
            self.numbered(ORDERS),
            filled=["create_time"],
            user_id=repeat_user_id_gen,
        )
        return {
            schemas.LOG: self.log(),
            schemas.USER_INFO: users + users[::7],
            schemas.ORDER_INFO: orders,
            schemas.ORDER_DETAIL: self.rows(
                schemas.ORDER_DETAIL,
                self.numbered(LINES),
                filled=["order_id", "sku_id", "create_time"],
                order_id=order_id_gen,
                sku_id=sku_id_gen,
            ),
            schemas.ORDER_DETAIL_PROMO: self.rows(
                schemas.ORDER_DETAIL_PROMO,
                (
                    {"order_detail_id": detail_id, "kind": kind, "ds": ds_gen()}
                    for kind in ("activity", "coupon")
                    for detail_id in self.chance.sample(range(1, LINES + 10), 150)
                ),
            ),
            schemas.PAYMENT_INFO: self.payments(orders, user_id_gen),
            schemas.ORDER_STATUS_LOG: statuses + statuses[::9],
            schemas.CART_FAVOR_INFO: self.rows(
                schemas.CART_FAVOR_INFO,
                (
                    key | {"kind": kind}
                    for kind in ("cart", "favor")
                    for key in self.numbered(150)
                ),
                filled=["sku_id", "create_time"],
                user_id=repeat_user_id_gen,
                sku_id=sku_id_gen,
                is_ordered=self.one_of(["0", "1", "0 "]),
            ),
            schemas.COUPON_USE: self.rows(
                schemas.COUPON_USE, self.numbered(150), order_id=order_id_gen
            ),
            schemas.SKU_INFO: self.catalogue(),
            schemas.SKU_ATTR_VALUE: attributes + attributes[::5],
            schemas.BASE_INFO: self.rows(
                schemas.BASE_INFO,
                (
                    {"id": i, "kind": kind, "ds": ds}
                    for ds in SNAPSHOT_DAYS
                    for kind, count in BASE_TABLE_SIZES.items()
                    for i in range(1, count + 1)
                ),
                dic_code=self.one_of(CODES),
                type_code=self.one_of(CODES),
                range_type=self.one_of(CODES),
                parent_code=self.one_of(["11", "31", "32", "33"]),
                is_workday=self.one_of(["0", "1"]),
            ),
        }

    def payments(
        self, orders: list[dict], user_id_gen: Callable[[], int]
    ) -> list[dict]:
        """Generate payments, mostly at or near the boundaries of the 30-minute window after their order."""
        payments = self.rows(
            schemas.PAYMENT_INFO,
            self.numbered(250),
            filled=["order_id"],
            order_id=self.id_up_to(ORDERS + 5),
            user_id=user_id_gen,
            payment_type=self.one_of(CODES[:3]),
            payment_status=self.one_of(["1602", "1602", "1603"]),
        )
        for payment in payments:
            if (
                payment["callback_time"]
                and payment["order_id"] <= ORDERS
                and self.chance.random() < 0.7
            ):
                delay = timedelta(
                    seconds=self.chance.choice([-0.5, 0, 61.5, 1800, 1800.001])
                )
                payment["callback_time"] = (
                    orders[payment["order_id"] - 1]["create_time"] + delay
                )
        return payments

    def catalogue(self) -> list[dict]:
        """Generate three daily SKU snapshots in which products are inserted, deleted, updated or unchanged."""
        base_products = self.rows(
            schemas.SKU_INFO, self.numbered(SKUS), category3_id=self.one_of([1, 2, 6])
        )
        snapshot_rows = []
        for ds in SNAPSHOT_DAYS:
            for product, variant in zip(
                base_products,
                self.rows(schemas.SKU_INFO, self.numbered(SKUS)),
                strict=True,
            ):
                changes = {
                    name: variant[name]
                    for name in self.chance.sample(
                        list(variant), self.chance.choice([0, 3])
                    )
                }
                if self.chance.random() < 0.85:
                    snapshot_rows.append(product | changes | {"ds": ds})
        return snapshot_rows

    def log(self) -> list[dict]:
        lines = [{"log": line, "ds": self.load_day()} for line in MALFORMED_LOG_LINES]
        for _ in range(1200):
            line = self.log_line()
            malformed_lines = [
                line[: len(line) // 2],
                line + line,
                line + " x",
                line.replace('"', "'"),
                f"[{line}]",
            ]
            equivalent_lines = [
                f" {line}\t",
                line.replace("refer", "\\u0072efer").replace("uid", "ui\\u0064"),
            ]
            if self.chance.random() < 0.15:
                line = self.chance.choice(malformed_lines + equivalent_lines)
            lines.append({"log": line, "ds": self.load_day()})
        return (
            lines
            + lines[::10]
            + [line | {"ds": self.load_day()} for line in lines[::15]]
        )

    def log_line(self) -> str:
        text_gen = self.one_of(TEXTS[:4])
        common = self.members(
            ar=self.number(self.id_up_to(2)),
            ba=self.one_of(TEXTS[4:]),
            ch=text_gen,
            is_new=self.one_of(["0", "1"]),
            md=self.one_of(["m"]),
            mid=self.one_of(["", *(f"d{i}" for i in range(25))]),
            os=self.one_of(["o"]),
            uid=self.number(
                lambda: min(
                    self.chance.randint(1, USERS + 3), self.chance.randint(1, USERS + 3)
                )
            ),
            vc=self.one_of(["v"]),
            sid=self.one_of([f"s{i}" for i in range(20)]),
        )
        page = self.members(
            page_id=self.one_of(PAGES),
            last_page_id=self.one_of(PAGES),
            item_type=self.one_of(["sku_id", "sku_id", "keyword"]),
            item=self.one_of([*map(str, range(1, SKUS + 2)), "01", "tent"]),
            from_pos_id=self.number(self.id_up_to(4)),
            from_pos_seq=self.number(self.id_up_to(2)),
            refer_id=self.number(self.id_up_to(4)),
            during_time=self.number(self.one_of([-5, 0, 999, 1000, 61_000])),
        )
        event = self.members(
            common=self.one_of([common] * 20 + ["none", [common]]),
            page=self.one_of([page]),
            ts=self.number(lambda: to_epoch_millis(self.moment())),
            displays=self.one_of([[{"item": "1", "page": {}}]]),
        )
        return json.dumps(event, ensure_ascii=self.chance.random() < 0.5)

    def members(self, **generators: Callable[[], object]) -> dict:
        """Build a JSON object with shuffled keys, where each field is occasionally missing or null."""
        names = [name for name in generators if self.chance.random() > 0.04]
        self.chance.shuffle(names)
        return {
            name: generators[name]() if self.chance.random() > 0.04 else None
            for name in names
        }

    def number(self, generator: Callable[[], int]) -> Callable[[], object]:
        """Wrap ``generator`` to return an integer, a numeric string or, occasionally, an invalid value."""
        return lambda: self.chance.choices(
            [generator(), str(generator()), self.chance.choice(INVALID_NUMBERS)],
            [6, 6, 1],
        )[0]

    def rows(
        self,
        table: Table,
        keys: Iterable[dict],
        filled: Sequence[str] = (),
        **generators: Callable,
    ) -> list[dict]:
        """Generate one row per key, populating other columns from ``generators`` or their data type's default."""
        generators_by_type = {
            "bigint": self.id_up_to(5),
            "string": self.one_of(TEXTS),
            "decimal(16,2)": self.one_of(
                [Decimal(text) for text in ("0.00", "0.05", "7.50", "100.00", "-1.00")]
            ),
            "date": self.one_of([*DAYS, date(2024, 12, 30)]),
            "timestamp_ntz": self.moment,
        }

        def generate_value(name: str, dtype: str) -> object:
            is_non_null = name in filled or self.chance.random() > self.null_share
            return (
                generators.get(name, generators_by_type[dtype])()
                if is_non_null
                else None
            )

        return [
            {name: generate_value(name, dtype) for name, dtype in table.types.items()}
            | key
            for key in keys
        ]

    def numbered(self, count: int) -> list[dict]:
        return [{"id": i, "ds": self.load_day()} for i in range(1, count + 1)]

    def one_of(self, values: Sequence) -> Callable:
        return lambda: self.chance.choice(values)

    def id_up_to(self, max_id: int) -> Callable[[], int]:
        return self.one_of(range(1, max_id + 1))

    def moment(self) -> datetime:
        return datetime.combine(
            self.chance.choice(DAYS), self.chance.choice(BOUNDARY_TIMES)
        )

    def load_day(self) -> str:
        return self.chance.choice(DAYS).strftime("%Y%m%d")
