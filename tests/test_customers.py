"""Tests for customer erasure and duplicate detection. All customer data is synthetic."""

import random
import string

import pytest

from myolake import tables
from myolake.batch import erasure
from myolake.batch.erasure import ErasureTarget, erase_customers
from myolake.operators.duplicates import find_probable_duplicates
from tests.support import (
    parse_utc,
    collect_by_key,
    make_customer,
    day,
    create_input_df,
    collect_sorted_rows,
    signal,
    version,
)


@pytest.fixture
def versions(spark):
    """Change log in which customer 1 is deleted and customer 2 is deleted, then restored."""
    change_log = [version(1, 2, deleted=1), version(2, 2, deleted=1), version(2, 3)]
    return create_input_df(spark, "customer_versions", change_log)


@pytest.fixture
def cleanings(spark, warehouse):
    object_keys = ["report_1.json", "report_01.json", "report_2.json"]
    inputs = [
        (
            "emg_signals",
            [signal(user_id) for user_id in (1, 1, 2, 9, None)],
            tables.RETAINED_SIGNALS,
        ),
        ("daily_reports", [day(1), day(2)], tables.RETAINED_DAILY_REPORTS),
        (
            "stored_reports",
            [(key, parse_utc("2024-01-01"), "") for key in object_keys],
            tables.RETAINED_OBJECTS,
        ),
    ]
    return [
        ErasureTarget(create_input_df(spark, name, rows), warehouse.table(spec))
        for name, rows, spec in inputs
    ]


def test_erasure_removes_only_deleted_customers_and_is_idempotent(versions, cleanings):
    assert collect_sorted_rows(erase_customers(versions, *cleanings)) == [
        (1, parse_utc("2024-01-01"), 2, 1, True)
    ]
    signals_df, daily_df, objects_df = (target.read() for _, target in cleanings)
    assert collect_sorted_rows(signals_df, "user_id") == [(None,), (2,), (9,)]
    assert collect_sorted_rows(daily_df, "user_id") == [(2,)]
    assert collect_sorted_rows(objects_df, "object_key") == [
        ("report_01.json",),
        ("report_2.json",),
    ]

    rerun_targets = [ErasureTarget(target.read(), target) for _, target in cleanings]
    assert collect_sorted_rows(erase_customers(versions, *rerun_targets)) == [
        (1, parse_utc("2024-01-01"), 0, 0, False)
    ]


def test_erasure_raises_if_customer_data_remains(versions, cleanings, monkeypatch):
    monkeypatch.setattr(erasure, "lookup_join", lambda df, *_: df)
    with pytest.raises(RuntimeError, match="1 erased customers"):
        erase_customers(versions, *cleanings)


def test_fuzzy_name_match_requires_another_matching_attribute(spark):
    shared_contact = {"address": "5 Elm Row", "phone": "555-0100"}
    customers = [
        make_customer(
            1, name="Marta Keller", email="mk@example.com", gender="F", **shared_contact
        ),
        make_customer(2, "31", name="KELLER, Marta", email=" MK@example.com"),
        make_customer(3, "32", name="Marta Kelelr", phone="(555) 0100"),
        make_customer(4, name="Marta Brandt", address="5 elm row."),
        make_customer(5, name="Martha Keller", gender="f"),
        make_customer(6, "62", name="Jonas Keller", **shared_contact),
        make_customer(7, "55", name="Marta Keller"),
        make_customer(8, name=None, **shared_contact),
        make_customer(9, name="NA", gender="F"),
        make_customer(10, name="NA", gender="F"),
    ]
    matches = collect_by_key(
        find_probable_duplicates(create_input_df(spark, "crm_customers", customers))
    )
    assert {user_id: row["same_as_id"] for user_id, row in matches.items()} == {
        2: 1,
        3: 1,
        4: 1,
        5: 1,
    }
    assert matches[2]["name_similarity"] == 1 and matches[2]["same_email"]
    assert matches[2]["match_score"] > matches[3]["match_score"] > 0


def test_matching_tolerates_middle_names_and_accents_but_excludes_relatives(spark):
    names = [
        "Renée Joël",
        "Renee Joel",
        'Renée "Ria" Joël',
        "Joe\u0308l-Brandt, Renee",
        "Luc Joël",
    ]
    names += ["Eva Ria Joël", "", "Joël"]
    customers = [
        make_customer(n, str(n), name=name, email="j@example.com")
        for n, name in enumerate(names)
    ]
    matches_df = find_probable_duplicates(
        create_input_df(spark, "crm_customers", customers)
    )
    assert collect_sorted_rows(matches_df, "user_id", "same_as_id") == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_finds_duplicates_with_typos_despite_placeholder_phone(spark):
    rng = random.Random(1)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def inject_typo(name):
        prefix, (a, b, *rest) = name[: (position := rng.randrange(6))], name[position:]
        return prefix + rng.choice([b, b + a, "é" + b, a + a + b]) + "".join(rest)

    originals = [
        make_customer(
            n,
            name=f"{random_word()} {random_word()}",
            address=random_word(),
            phone="000" if n % 3 else str(n),
        )
        for n in range(600)
    ]
    duplicates = [
        make_customer(
            1000 + n,
            "31",
            name=inject_typo(customer["name"]),
            **{shared_field: customer[shared_field]},
        )
        for n, customer in enumerate(originals[:150])
        for shared_field in [rng.choice(["email", "phone", "address"])]
    ]
    matches_df = find_probable_duplicates(
        create_input_df(spark, "crm_customers", originals + duplicates)
    )
    assert collect_sorted_rows(matches_df, "user_id", "same_as_id") == [
        (1000 + n, n) for n in range(150)
    ]


def test_short_names_match_when_contact_details_match(spark):
    shared_contact = {
        "email": "li@example.com",
        "phone": "555-0100",
        "address": "5 Elm Row",
    }
    customers = [
        make_customer(n, name=name, **shared_contact)
        for n, name in enumerate(["李明", "李明", "李华"])
    ]
    customers += [make_customer(n, name="NA", **shared_contact) for n in (3, 4)]
    matches_df = find_probable_duplicates(
        create_input_df(spark, "crm_customers", customers)
    )
    assert collect_sorted_rows(matches_df, "user_id", "same_as_id") == [(1, 0)]


@pytest.mark.parametrize("phone", ["000", "+999 000 000000000", "555-0100"])
def test_customers_sharing_one_name_token_and_phone_do_not_match(spark, phone):
    names = ["Anna Schmidt", "Anna Kowalski", "Piotr Kowalski"]
    customers = [
        make_customer(n, name=name, phone=phone) for n, name in enumerate(names)
    ]
    assert find_probable_duplicates(
        create_input_df(spark, "crm_customers", customers)
    ).isEmpty()


def test_weak_matches_are_not_transitive(spark):
    customers = [
        make_customer(1, name="Anna Schmidt", address="5 Elm Row"),
        make_customer(2, name="Anna Kowalski", address="5 Elm Row", phone="555-0100"),
        make_customer(3, name="A. Kowalski", phone="555-0100"),
    ]
    matches_df = find_probable_duplicates(
        create_input_df(spark, "crm_customers", customers)
    )
    assert collect_sorted_rows(matches_df, "user_id", "same_as_id") == [(2, 1)]


def test_finds_duplicates_without_false_positives_from_common_names_and_shared_phone(
    spark,
):
    rng = random.Random(1)
    first_names = "Anna Piotr Marta Jonas Elena Tomasz Sofia Viktor".split()
    last_names = "Schmidt Kowalski Keller Novak Rossi Dubois".split()
    customers = [
        make_customer(
            n,
            str(rng.randint(20, 70)),
            name=f"{rng.choice(first_names)} {rng.choice(last_names)}",
            gender=rng.choice("FM"),
            phone=f"555 {n:04d} 31" if n % 3 else "+1 555 0199 200",
        )
        for n in range(900)
    ]
    duplicates = [
        customer | {"id": 1000 + n, "name": customer["name"][:-1], "phone": None}
        for n, customer in enumerate(customers[:100])
    ]
    matches_df = find_probable_duplicates(
        create_input_df(spark, "crm_customers", customers + duplicates)
    )
    assert collect_sorted_rows(matches_df, "user_id", "same_as_id") == [
        (1000 + n, n) for n in range(100)
    ]
