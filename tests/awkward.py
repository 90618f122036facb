"""Small input tables covering the edge cases their schemas allow. All data is synthetic.

Each table is skewed so that one hot key holds about a third of the rows, and includes boundary values, tied
timestamps and duplicates wherever the feed can produce them. Some files and responses are intentionally malformed.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tallylake.settings import TXN_TYPES
from tests.support import HEADER, at, make_csv_line, sha256

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "c7",
    " C7",
    "C7 ",
    "X1",
    "M",
    "m3",
    "Ç9",
    "😀1",
    "～1",
    'C"8,',
    "C" + "9" * 300,
]
EDGE_CASE_TYPES = [None, "", "transfer", "TRANSFER ", " CASH_IN", "ÜBERTRAG", 'a,"b"']
EDGE_CASE_FLAGS = [None, "", "true", "1.0", " 1", "01", "2"]
EDGE_CASE_STEPS = ["", "x", "1.5", "1234567", " 25 ", "+3", "0", "-30", "\t2", "２"]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "n/a",
        "12,5",
        "１２",
        "\t3",
        "3\n",
        "NaN",
        "1e",
        "1e400",
        "9999999999999999.995",
    ),
    *(
        "0",
        "-0.004",
        "-0.125",
        ".5",
        "5.",
        "+7.125",
        " 3.5 ",
        "1.25E7",
        "25e-3",
        "9999999999999999.99",
    ),
    *("100000", "100000.01", "200000.00", "200000.01", "10000000", "10000000.01"),
]


class RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hot(self, num_keys):
        """Return the hot key 0 with probability 1/3, otherwise a uniform random integer below `num_keys`."""
        return 0 if self.random() < 1 / 3 else self.randrange(num_keys)

    def with_repeats(self, rows):
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def tables(seed=1):
    rng = RandomDataGenerator(seed)
    transactions = raw_transactions(rng)
    log_rows = run_log(rng)
    payments = card_payments(rng)
    return {
        "raw_transactions": transactions,
        "load_manifests": load_manifests(transactions),
        "landing_files": landing_files(),
        "raw_rates": raw_rates(),
        "rate_responses": rate_responses(rng),
        "txn_types": txn_types(),
        "run_log": rng.with_repeats(log_rows),
        "check_results": check_results(rng, log_rows),
        "label_updates": rng.with_repeats(label_updates(rng, transactions)),
        "card_payments": rng.with_repeats(payments),
        "settlement_lines": settlement_lines(rng, payments),
        "customer_changes": rng.with_repeats(customer_changes(rng)),
    }


def raw_transactions(rng):
    def random_amount():
        return rng.mostly(
            f"{rng.hot(40) * 7_919.37 + 150_000:.2f}", EDGE_CASE_AMOUNTS, 0.25
        )

    rows = []
    for row_number in range(1, 901):
        day = [5, 0, 1, 7, 8, 9, 12, 18, 19, 20, 30, 31][rng.hot(12)]
        file_index = rng.hot(5)
        record = {
            "step": rng.mostly(
                str(day * 24 + rng.choice([1, 2, 13, 24])), EDGE_CASE_STEPS, 0.05
            ),
            "txn_type": rng.mostly(
                rng.choice([*TXN_TYPES, "TRANSFER", "TRANSFER"]), EDGE_CASE_TYPES
            ),
            "amount": random_amount(),
            "nameorig": rng.mostly(f"C{rng.hot(150)}", EDGE_CASE_IDS),
            "oldbalanceorg": random_amount(),
            "newbalanceorig": rng.choice(["0.0", random_amount()]),
            "namedest": rng.mostly(
                rng.choice(["M1", f"C{rng.hot(150) + 1}", f"C{rng.hot(150) + 1}"]),
                EDGE_CASE_IDS,
            ),
            "oldbalancedest": rng.choice(["0.0", random_amount()]),
            "newbalancedest": rng.choice(["0.0", random_amount()]),
            "isfraud": rng.mostly(rng.choice("001"), EDGE_CASE_FLAGS),
            "isflaggedfraud": rng.mostly(rng.choice("00001"), EDGE_CASE_FLAGS),
        }
        lineage = {
            "source_sha256": sha256(f"file {file_index}"),
            "source_row": row_number,
            "source_file": f"export {file_index // 2}.csv",
            "ingested_at": at(
                [
                    "2025-01-10",
                    "2025-01-15",
                    "2025-01-28",
                    "2025-01-29",
                    "2025-01-14T23:59:59",
                ][file_index]
            ),
        }
        rows.append((rng.mostly(record, rows[:5], 0.05) if rows else record) | lineage)
    return rows


def load_manifests(transactions):
    def make_manifest(file_index, row_count_delta):
        digest = sha256(f"file {file_index}")
        total_rows = (
            sum(row["source_sha256"] == digest for row in transactions)
            + row_count_delta
        )
        name = f"export {file_index // 2}.csv"
        return {
            "source_sha256": digest,
            "source_file": name,
            "ingested_at": at("2025-02-01"),
            "total_rows": total_rows,
        }

    return [
        make_manifest(0, 0),
        make_manifest(1, 1),
        make_manifest(2, -1),
        make_manifest(7, 0),
        make_manifest(8, 5),
    ]


def landing_files():
    valid_csv = "\n".join(
        [
            HEADER,
            make_csv_line(),
            make_csv_line(),
            make_csv_line(step="25", amount="1.25E3"),
            "",
        ]
    )
    reordered_csv = "\n".join(
        ",".join([*reversed(line.split(",")), "memo"])
        for line in (HEADER, make_csv_line(step="49"))
    )
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    bom_csv = "\ufeff" + "\r\n".join(
        [HEADER, "", make_csv_line(step="+24"), make_csv_line(step=" 2 ")]
    )
    file_contents = {
        ("plain.csv", "prod", "01-05"): valid_csv,
        ("a copy (1) 100%.csv", "prod", "01-05"): valid_csv,
        ("_late copy.gz", "ci", "01-25"): valid_csv,
        ("marked: ü[1].csv", "prod", "01-20"): bom_csv,
        ("reordered.csv", "prod", "01-21"): reordered_csv,
        ("quoted.csv", "ci", "01-06"): "\n\n"
        + quoted_header
        + "\n"
        + make_csv_line(step='"3"', nameorig='"C""1,"', namedest='""'),
        ("odd values.csv", "ci", "01-22"): "\n".join(
            [HEADER, make_csv_line(step="0", amount="", txn_type=" é\\ ")]
        ),
        ("bad flag.csv", "dev", "01-07"): "\n".join(
            [HEADER, make_csv_line(), make_csv_line(isfraud="true")]
        ),
        ("header only.csv", "dev", "01-07"): HEADER,
        ("header only again.csv", "dev", "01-08"): HEADER,
        ("no bytes.csv", "dev", "01-08"): "",
        ("blank.csv", "dev", "01-08"): "\ufeff\n\r\n",
        ("cut off.csv", "dev", "01-09"): valid_csv + "4,PAYM",
        ("cut off again.csv", "dev", "01-23"): valid_csv + "4,PAYM",
        ("too wide.csv", "dev", "01-09"): valid_csv + make_csv_line() + ",",
        ("only a space.csv", "dev", "01-09"): valid_csv + " \n",
        ("header twice.csv", "dev", "01-09"): valid_csv + valid_csv,
        ("bad step.csv", "dev", "01-09"): valid_csv + make_csv_line(step="1234567"),
        ("wrong case.csv", "dev", "01-09"): valid_csv.replace("isFraud", "isfraud"),
    }
    return [
        {
            "file_name": name,
            "env": env,
            "landed_at": at(f"2025-{day}"),
            "csv_text": text,
        }
        for (name, env, day), text in file_contents.items()
    ]


def raw_rates():
    rates_by_date = {
        "2024-12-31": '{"USD": 1.03}',
        "2025-01-02": '{"GBP": "0.845", "USD": 1.123456785, "CHF": 1}',
        "2025-01-03": '{"GBP": null, "usd": 9}',
        "2025-01-08": '{"GBP": true, "USD": "n/a"}',
        "2025-01-09": '{"GBP": 0.9, "USD": 1.5',
        "2025-01-10": '{"GBP": 0, "USD": 105e-2}',
        "2025-01-13": '{"USD": 7} and more',
        "2025-01-20": "[1.1]",
        "2025-01-31": '{"GBP": [0.8], "USD": 1}',
        "2025-02-30": '{"USD": 2}',
        "2025-2-3": '{"USD": 2}',
    }
    lineage = {
        "base_currency": "EUR",
        "source_url": "https://rates.example/stored",
        "ingested_at": at("2025-02-01"),
    }
    return [
        {"rate_date": day, "rates_json": text} | lineage
        for day, text in rates_by_date.items()
    ]


def rate_responses(rng):
    responses = []
    for response_id in range(60):
        start = date(2024, 12, 18) + timedelta(days=rng.hot(27) * 4)
        days = [str(start + timedelta(days=offset)) for offset in (-1, 0, 4, 5, 6)]
        edge_case_rates = [
            None,
            5,
            {},
            {"USD": "1.25", "GBP": "x"},
            {"CHF": 1.5, "GBP": None},
        ]
        rates = {
            day: rng.mostly(
                {"USD": rng.randrange(100, 130) / 100, "GBP": 0.85}, edge_case_rates
            )
            for day in days
        }
        payload = json.dumps(
            {
                "base": rng.mostly("EUR", [None, "USD"]),
                "rates": rates | {"latest": {"USD": 3}},
            }
        )
        malformed = [
            None,
            "",
            "<html>",
            payload[:-1],
            payload + "}",
            f"[{payload}]",
            '{"rates": []}',
            '{"base": "EUR"}',
        ]
        responses.append(
            {
                "response_id": response_id,
                "fetched_at": at("2025-04-01") + timedelta(hours=rng.hot(3)),
                "request_url": f"https://rates.example/{response_id}",
                "start_date": start,
                "end_date": start + timedelta(days=5),
                "http_status": rng.mostly(200, [None, 502]),
                "payload": rng.mostly(payload, malformed, 0.3),
            }
        )
    return responses


def txn_types():
    rows = [
        ("PAYMENT", "out", "no"),
        ("TRANSFER", "OUT", " YES "),
        ("CASH_OUT", None, "1"),
        ("DEBIT", "in", "maybe"),
    ]
    return [
        dict(zip(("txn_type", "direction", "can_be_fraud"), row))
        for row in [*rows, ("", "in", "t")]
    ]


def run_log(rng):
    rows = []
    for run_number in range(150):
        job, env = [
            ("a", "prod"),
            ("a", "dev"),
            ("b", "prod"),
            ("B", "prod"),
            ("c", "Prod"),
        ][rng.hot(5)]
        day = rng.randrange(6 if job == "b" else 14)
        start = at("2025-01-01") + timedelta(days=day, minutes=rng.choice([440, 1435]))
        steps = ["transactions_to_bronze", "fx_rates_to_bronze", "model_build"][
            : rng.choice([0, 1, 2, 3, 3, 3])
        ]
        for step in steps + rng.mostly(["pipeline"], [[]]):
            failure_rate = 0.7 if step == "pipeline" else 0.2
            rows.append(
                {
                    "run_id": f"run-{run_number}",
                    "job_name": job,
                    "env": env,
                    "step": step,
                    "status": rng.mostly(
                        "success", ["failed", "failed", "Success"], failure_rate
                    ),
                    "started_at": start + timedelta(seconds=rng.randrange(2)),
                    "finished_at": start
                    + timedelta(seconds=rng.choice([2.5, 600, 600.000001])),
                    "duration_s": rng.choice([None, 0.25, 0.15, 2.449999, 1e-7, -0.35]),
                    "rows_out": rng.choice([None, 3]),
                    "message": rng.mostly("stopped", [None, ""]),
                    "error_message": rng.mostly(
                        "disk full", [None, "", "😀" * 4_000, "😀" * 4_001], 0.3
                    ),
                }
            )
    return rows


def check_results(rng, log_rows):
    build_run_ids = [
        row["run_id"]
        for row in log_rows
        if row["step"] == "model_build" and row["status"] == "success"
    ]
    run_ids = build_run_ids + [f"run-{i}" for i in range(140, 160)]
    return [
        {
            "run_id": run_ids[rng.hot(len(run_ids))],
            "unique_id": rng.choice(["", "test.", "test.bank.", "test.bank.a.b.", ".."])
            + f"{i}%s",
            "status": rng.choice(
                ["success", "pass", "warn", "warn", "fail", "error", "skipped", "FAIL"]
            ),
            "failures": rng.choice([None, 0, 7]),
            "message": rng.choice([None, "", "too many"]),
        }
        for i in range(300)
    ]


def label_updates(rng, transactions):
    targets = [transactions[rng.hot(80)] for _ in range(200)]
    return [
        {
            "label_id": label_id,
            "source_sha256": rng.mostly(target["source_sha256"], ["unknown"]),
            "source_row": target["source_row"],
            "is_fraud": rng.choice([None, True, False]),
            "labeled_at": at(
                rng.choice(
                    ["2025-01-20", "2025-03-14T23:59:59", "2025-03-15", "2025-04-09"]
                )
            ),
        }
        for label_id, target in enumerate(targets)
    ]


def card_payments(rng):
    payments = []
    for payment_id in range(300):
        seconds_from_midnight = rng.choice(
            [-600, -301, -300, -1e-6, 0, 299, 300, 3_600]
        )
        paid_at = at("2025-01-30") + timedelta(
            days=rng.hot(4), seconds=seconds_from_midnight
        )
        status = rng.mostly(
            "approved", ["declined", "declined", "Approved", "", None], 0.3
        )
        payments.append(
            {
                "payment_id": payment_id,
                "event_ts": rng.mostly(paid_at, [None], 0.05),
                "published_at": paid_at + timedelta(days=rng.randrange(9)),
                "customer_id": rng.mostly(f"C{rng.hot(3)}", EDGE_CASE_IDS),
                "merchant_id": rng.mostly(f"M{rng.hot(5)}", EDGE_CASE_IDS),
                "amount_eur": rng.mostly(
                    Decimal(rng.randrange(-500, 5_000)) / 100, [None]
                ),
                "status": status if payment_id else "approved",
            }
        )
    return payments


def settlement_lines(rng, payments):
    settled_payments = [payments[rng.hot(len(payments))] for _ in range(300)]
    return [
        {
            "settlement_file": f'day, "part" {i % 2}.csv',
            "line_no": i // 2,
            "settlement_date": date(2025, 1, 29) + timedelta(days=rng.randrange(8)),
            "payment_id": rng.mostly(payment["payment_id"], [None, -1, 10**15]),
            "merchant_id": payment["merchant_id"],
            "amount": rng.mostly(str(payment["amount_eur"]), EDGE_CASE_AMOUNTS),
            "fee": rng.mostly("0.20", EDGE_CASE_AMOUNTS),
        }
        for i, payment in enumerate(settled_payments)
    ]


def customer_changes(rng):
    def make_after_image():
        fields = {
            "segment": rng.mostly("retail", [None, "", "Retail"]),
            "country": rng.mostly(None, ["IE"]),
            "risk_tier": rng.mostly("low", [None, "high"]),
            "email": f"{rng.random()}@example.com",
        }
        return rng.mostly(fields, [None])

    return [
        {
            "lsn": lsn,
            "op": rng.choice("rcuuuuddD"),
            "committed_at": at("2025-01-01") + timedelta(hours=12 * rng.randrange(60)),
            "customer_id": rng.mostly(f"C{rng.hot(60)}", EDGE_CASE_IDS[1:]),
            "row_after": make_after_image(),
        }
        for lsn in range(400)
    ]
