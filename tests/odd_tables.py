"""Copies of the sample tables with synthetic, deliberately malformed edge-case rows appended."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    CSV_HEADER,
    make_timestamp,
    make_payment,
    request_body,
    make_review,
)

NAN, INF = float("nan"), float("inf")
_APP_ID = "example.quillmoor.bankapp"
_EDGE_CASE_TEXTS = (
    "CAN'T log-in!! error, PIN pin",
    'a "quoted", back\\slash\r\nand\rbreaks\n\nnot the working',
    " Très LENT 😡 ПЛОХО slow2 slow ",
    "#!?",
    "NULL",
    "the",
    "bad " * 512 + "best " * 600 + "dark mode",
)
_EDGE_CASE_CSV_FILES = {
    "blank.csv": ["", ""],
    "header only.csv": ["", CSV_HEADER],
    "two missing ids.csv": [
        CSV_HEADER,
        "NA,c,p,a,b,c,1,1,2025-01-01,2",
        '"",c,p,a,b,c,1,1,2025-01-01,2',
    ],
    "awkward.csv": [
        f"Memo,{CSV_HEADER}",
        r'"a ""b"", c\",x1,odd, p ,"null",b,c,1e3,inf,2025-01-01 23:30:00.123456-01:00,2.0',
        "",
        '"""",x2,odd,p,a,b,c,five,-0.1,2025-01-02,2.5',
        ",,odd,p,a,b,c,1,1,2025-01-03",
    ],
}

_EDGE_CASE_ROWS = {
    "payments": [
        make_payment("o1", "only invalid", time="2025-02-30"),
        make_payment(
            "o2", "only invalid", time="2025-01-01T10:00:00Z\n", provider_id="missing"
        ),
        make_payment(
            None,
            "all null",
            **dict.fromkeys(
                (
                    "product_id",
                    "product_category",
                    "channel_id",
                    "provider_id",
                    "pricing_strategy",
                )
            ),
            amount=NAN,
            transaction_value=INF,
        ),
        make_payment(
            "o3",
            "",
            product_id="",
            pricing_strategy=10,
            channel_id="Web",
            time="2024-10-01T01:00:00+03:00",
        ),
        make_payment(
            "o4",
            "",
            pricing_strategy=2,
            channel_id="app",
            amount=-0.0,
            transaction_value=-50.0,
        ),
        *[make_payment("copied", "copies", amount=0.1, transaction_value=0.1)] * 3,
        make_payment("resent", "copies", amount=NAN),
        make_payment(
            "resent",
            "copies",
            amount=None,
            time="2025-03-01T03:00:00+03:00",
            received_at=make_timestamp(5),
            memo="again",
        ),
        make_payment("reused", "copies", product_id=None),
        make_payment("reused", "copies"),
    ],
    "payment_csv_lines": [
        {"file_name": file_name, "line_no": 10 * i, "line_text": line}
        for file_name, lines in _EDGE_CASE_CSV_FILES.items()
        for i, line in enumerate(lines)
    ],
    "past_profiles": [
        {"customer_id": "empty", "is_high_risk": 1},
        {
            "customer_id": "endless",
            "is_high_risk": 0,
            "active_days": INF,
            "dominant_channel": "",
        },
        {
            "customer_id": "stray",
            "is_high_risk": 7,
            "active_days": 1e9,
            "dominant_channel": "never labelled",
        },
    ],
    "score_requests": [
        {"request_id": i, "received_at": make_timestamp(i), "request_body": body}
        for i, body in enumerate(
            [
                request_body() + " x",
                f"[{request_body()}]",
                "{}",
                request_body(
                    "customer_id", dominant_channel="", dominant_pricing_strategy="7.0"
                ),
                request_body(Debit_Ratio=None, debit_ratio=1.5, customer_id=5),
                request_body(dominant_pricing_strategy=2**31, active_days="1e400"),
            ]
        )
    ],
    "holdout_scores": [
        {
            "training_id": 99,
            "model_family": "odd",
            "customer_id": f"c{i}",
            "is_high_risk": label,
            "probability": p,
        }
        for i, (label, p) in enumerate(
            [(0, 0.0), (1, -0.0), (1, 0.15), (0, 1.5), (1, INF), (None, 0.3)]
        )
    ]
    * 2,
    "app_reviews": [
        *[
            make_review(f"odd-{i}", f" {text}\t", app_id=_APP_ID, review_source="")
            for i, text in enumerate(_EDGE_CASE_TEXTS)
        ],
        make_review("odd-0", " \r\n", hours=9, app_id=_APP_ID),
        make_review("stored-0", "newer", hours=1, app_id=_APP_ID, review_source=None),
        make_review("stored-1", "same age", app_id=_APP_ID),
    ],
    "stored_reviews": [
        {
            "review_id": f"stored-{i}",
            "bank_id": 1,
            "review_text": text,
            "rating": i,
            "review_date": date(2023, 1 + i, 28),
            "model_label": label,
            "sentiment_score": score,
            "created_at": make_timestamp(),
            "updated_at": make_timestamp(),
        }
        for i, (text, (label, score)) in enumerate(
            zip(
                _EDGE_CASE_TEXTS,
                [
                    ("Negative", 0.7),
                    ("NEGATIVE", 1.0),
                    ("POSITIVE ", 0.9),
                    ("POSITIVE", NAN),
                ]
                * 2,
            )
        )
    ],
    "review_lexicon": [
        {"keyword": "?!", "list_kind": "theme", "topic": "Wordless", "weight": 9},
        {
            "keyword": "Très  lent",
            "list_kind": "theme",
            "topic": "Features & Functionality",
            "weight": 1,
        },
        {"keyword": "I'm here", "list_kind": "stop", "topic": "stop", "weight": 0},
    ],
    "saved_models": [],
    "banks": [],
    "sentiment_weights": [],
    "language_model": [],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    for table_name, rows in _EDGE_CASE_ROWS.items():
        sample = pq.read_table(f"{source_dir}/{table_name}.parquet")
        extended = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(extended, output_dir / f"{table_name}.parquet")
    return str(output_dir)
