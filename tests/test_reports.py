"""Test each report on a small input against hand-calculated results. 2025-01-06 is a Monday."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.tables import append_parquet_files, line, load
from tillhouse.jobs import all_jobs


def sale(day, amount=1, product="a", **changes):
    ts = f"2025-{day}" if isinstance(day, str) else f"2025-01-{day:02}"
    names = {"store_name": "s", "aisle": "x", "product_name": product}
    return line(
        **names | {"transaction_date": ts, "final_amount": float(amount)} | changes
    )


def refund(day, units, product="a", **changes):
    return sale(day, -1, product, quantity=-float(units), **changes)


# The second line corrects the first. The third is spelled differently, so it is a separate fact.
INGESTED_SALES = [
    sale(6, 9, total_amount=1.0),
    sale(6, 3.004, total_amount=4.0, discount_amount=1.0, loyalty_points=2),
    sale(6, 1.004, "A", total_amount=1.0, loyalty_points=None),
    sale(6, 1.004, aisle="y", total_amount=0.0, loyalty_points=None),
]

# Maps each job name to (input lines, expected output rows).
CASES = {
    "report_daily_revenue": (INGESTED_SALES, ["01-06 S A 5.00 5.01"]),
    "report_discount_impact": (
        INGESTED_SALES,
        ["S X 5.00 1.00 0.2", "S Y 0.00 0.00 -"],
    ),
    "report_loyalty_points": (INGESTED_SALES, ["A X 2 2", "A Y 1 -"]),
    "report_basket_trend": (INGESTED_SALES, ["01-06 3 5.01 1.67"]),
    "sales_cube": (
        [sale(6, 0.004), sale("02-03", 0.004), sale(7, 1, customer_id=2)],
        [
            f"{store} {aisle} {month}"
            for store in "S-"
            for aisle in "X-"
            for month in ("01-01 2 2 1.00", "02-01 1 1 0.00", "- 3 2 1.01")
        ],
    ),
    "top_products_per_store": (
        [
            *(sale(6, 1, name) for name in "abcdefghijk"),
            sale(12, 1, "K"),
            sale(13, 5, "j"),
        ],
        ["S 01-06 1 K 2 2.00", "S 01-13 1 J 1 5.00"]
        + [f"S 01-06 {rank} {name} 1 1.00" for rank, name in enumerate("ABCDEFGHI", 2)],
    ),
    "store_revenue_trend": (
        [sale(25, 1), sale("02-01", 2)],
        ["S 01-25 1.00 1.00 1.00 1.00", "S 02-01 2.00 2.00 3.00 2.00"]
        + [f"S 01-{day} 0.00 1.00 1.00 1.00" for day in range(26, 32)],
    ),
    "aisle_weekly_growth": (
        [sale(6, 2), sale(13, 3), sale(19, 1, aisle="y"), sale(27, 0)],
        [
            "S X 01-06 2.00 0.00 - 1.0",
            "S X 01-13 3.00 2.00 0.5 0.75",
            "S Y 01-13 1.00 0.00 - 0.25",
            "S X 01-27 0.00 0.00 - -",
        ],
    ),
    "product_abc_classes": (
        [sale(6, 70, "a"), sale(6, 10, "b"), sale(6, 15, "c"), sale(6, 5, "d")],
        [
            "A X 70.00 1 0.7 A",
            "C X 15.00 2 0.85 A",
            "B X 10.00 3 0.95 B",
            "D X 5.00 4 1.0 C",
        ],
    ),
    "store_hourly_traffic": (
        [
            sale("01-06 09:00"),
            sale("01-06 09:59"),
            sale("01-13 10:00", transaction_id=None),
        ],
        ["S 1 9 2 1 2 0.5", "S 1 10 1 0 2 0.0"],
    ),
    "customer_rfm": (
        [sale(6), sale(7), sale(9, 5, customer_id=2), sale(9, 1, customer_id=3)],
        ["1 2 2 2.00 1 4 2", "2 0 1 5.00 2 1 4", "3 0 1 1.00 2 1 1"],
    ),
    "cohort_retention": (
        [sale(6), sale(12, 2, customer_id=2), sale(20, 4), sale(21, 8, customer_id=3)],
        ["01-06 0 2 2 1.0 3.00", "01-06 2 2 1 0.5 4.00", "01-20 0 1 1 1.0 8.00"],
    ),
    "customer_points_ledger": (
        [sale(1), sale(1), sale(2, loyalty_points=None), sale(29, loyalty_points=5)],
        ["1 01-01 2 2 2", "1 01-02 0 2 2", "1 01-29 5 7 5"],
    ),
    "repurchase_intervals": (
        [*map(sale, (1, 1, 2, 4, 7, 17)), sale(5, customer_id=2), sale(5, 1, "b")],
        ["A 2 1 4 4.0 2.5", "B 1 0 0 - -"],
    ),
    "basket_metrics": (
        [
            sale(6, net, transaction_id=receipt)
            for receipt, net in zip("aabcd", (1, 2, 1, 4, 10))
        ]
        + [sale(6, 99, transaction_id=None)],
        ["S 01-06 4 1.25 4.50 3.00 10.00"],
    ),
    "price_history": (
        [sale(1), sale(3), sale(3, unit_price=3.0), sale(4, unit_price=3.0)],
        ["S A 01-01 01-04 2.000000000 - 2", "S A 01-04 - 3.000000000 2.000000000 1"],
    ),
    "discount_lift": (
        [
            sale(6),
            sale(6, quantity=2.0),
            sale(6, quantity=6.0, discount_amount=0.5),
            refund(6, 1),
        ],
        ["A 1 2 6.0 1.5 4.0 0.50"],
    ),
    "product_sales_gaps": (
        [*[sale(1)] * 14, sale(9), sale(13)],
        ["S A 01-02 01-08 7 14 3.5"],
    ),
    "revenue_anomalies": (
        [sale(day, net) for day, net in zip(range(1, 30, 7), (9, 10, 11, 12, 17))],
        [
            f"S 01-{day:02} {net}.00 11.0 1.0 False"
            for day, net in zip((1, 8, 15, 22), range(9, 13))
        ]
        + ["S 01-29 17.00 11.0 1.0 True"],
    ),
    # Product a goes from 2 units at 2.00 to 3 at 3.00; b is dropped, c is new, d has no quantity.
    "revenue_bridge": (
        [sale(6, 4, quantity=2.0), sale(6, 5, "b"), sale(6, 1, "d", quantity=None)]
        + [sale(13, 9, quantity=3.0), sale(13, 7, "c"), sale(13, 3, "d", quantity=0.0)],
        [
            "S 01-06 0.00 0.00 0.00 9.00 0.00 1.00 10.00",
            "S 01-13 10.00 2.00 3.00 7.00 -5.00 2.00 19.00",
        ],
    ),
    # Product a has three refunds, b was scanned twice, c is refunded above its price, d never sold.
    "matched_returns": (
        [sale(1), refund(2, 1), refund(2, 1), refund(3, 1), refund(2, 1, "d")]
        + [sale(1, 1, "b"), sale(1, 1, "b"), refund(2, 2, "b")]
        + [sale(1, 1, "c"), refund(2, 1, "c", unit_price=3.0)],
        [
            "r1 1 A 01-02 1.0 2.00 01-01 1.0 2.00 ok",
            "r1 1 A 01-02 1.0 2.00 01-01 1.0 2.00 more_than_bought",
            "r1 1 A 01-03 1.0 2.00 01-01 1.0 2.00 more_than_bought",
            "r1 1 B 01-02 2.0 2.00 01-01 2.0 2.00 ok",
            "r1 1 C 01-02 1.0 3.00 01-01 1.0 2.00 above_price_paid",
            "r1 1 D 01-02 1.0 2.00 - - - no_purchase",
        ],
    ),
}


def written(row):
    """Format a row as in ``CASES``: nulls become dashes; the year and midnight time are omitted."""
    text = " ".join("-" if value is None else str(value) for value in row)
    return text.replace("2025-", "").replace(" 00:00:00", "")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    jobs = all_jobs()
    base_dir = tmp_path_factory.mktemp("reports")

    def run_job(name):
        lines = CASES[name][0]
        raw_rows = load("2025-03-01", *lines)
        append_parquet_files(
            base_dir / name,
            grocery_transactions=lines,
            raw_grocery_transactions=raw_rows,
        )
        return jobs[name](spark, str(base_dir / name)).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert sorted(map(written, results[name].result())) == sorted(CASES[name][1])
