"""Test label variants, clock faults and order totals. All rows are synthetic test data."""

import json
from datetime import timedelta
from decimal import Decimal

from myolake.operators.orders import get_current_orders, compute_order_totals
from myolake.operators.quality import find_label_variants
from myolake.operators.sensors import detect_clock_faults
from tests.support import parse_utc, create_input_df, collect_sorted_rows, signal


def test_label_variants_map_to_most_frequent_spelling(spark):
    variants = ["DELTOÏD", "Deltoïd", "deltoid\t"]
    labels = ["Deltoid", "Deltoid", *variants, "Deltoids", "hand ", None]
    signals = create_input_df(
        spark, "emg_signals", [signal(muscle_group=label) for label in labels]
    )
    expected = [("muscle_group", variant, 1, "Deltoid") for variant in variants]
    assert collect_sorted_rows(find_label_variants(signals)) == expected


def test_resolved_clock_fault_is_reported_as_inactive(spark):
    rows = [signal(1, "2024-01-20 00:01:00")]
    rows += [signal(2, "2024-01-20 00:01:01"), signal(2, None)]
    rows += [
        signal(3, "1970-01-01"),
        signal(3, loaded="2024-01-21"),
        signal(None, None),
    ]
    faults = detect_clock_faults(
        create_input_df(spark, "emg_signals", rows), timedelta(minutes=1)
    )
    assert collect_sorted_rows(faults.drop("prosthesis_type", "last_fault_at")) == [
        (2, 2, 1, 0, 1, 61, True),
        (3, 2, 0, 1, 0, None, False),
    ]


def test_totals_count_only_latest_version_of_each_order(spark):
    changes = [
        (1, 2, "u", "shipped", "1200.50"),
        (1, 1, "c", "placed", "1100"),
        (2, 3, "c", "shipped", "unknown"),
        (2, 3, "c", "shipped", "unknown"),
        (3, 5, "d", None, None),
        (3, 4, "u", "placed", "10"),
    ]
    envelopes = []
    for offset, (order_id, lsn, op, status, amount) in enumerate(changes):
        row = {"id": order_id, "customer_id": 7, "status": status, "amount": amount}
        source = {"schema": "public", "table": "orders", "lsn": lsn}
        payload = json.dumps({"before": row, "after": row, "source": source, "op": op})
        envelopes.append((offset, parse_utc("2024-01-30"), payload))
    totals = compute_order_totals(
        get_current_orders(create_input_df(spark, "change_envelopes", envelopes))
    )
    assert collect_sorted_rows(totals) == [
        (7, "shipped", 2, 1, Decimal("1200.50"), parse_utc("2024-01-30"))
    ]
