"""Check the range, format and distribution of each column produced by the value generation jobs."""

import ipaddress
import json
import re
import string
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from standin.jobs import values
from tests.support import (
    AS_OF,
    MIN_DATE,
    SENTENCE_PATTERN,
    UUID4_PATTERN,
    assert_independent,
    assert_count_near,
    assert_proportions,
    assert_uniform,
    collect_columns,
    rows_of,
)


@pytest.fixture
def run(spark, data_dir, size_of):
    def run_job(job):
        actual = collect_columns(job(spark, data_dir))
        assert sorted(actual["row_no"]) == list(
            range(1, size_of("bank_atm_transaction") + 1)
        )
        return actual

    return run_job


def all_match(pattern, texts):
    return all(re.fullmatch(pattern, text) for text in texts)


def test_date_ranges_are_inferred_from_column_names(run):
    actual = run(values.generate_dates)
    assert_uniform(
        actual["birth_date"], AS_OF - timedelta(29200), AS_OF - timedelta(6570)
    )
    for name in ("expiry_date", "lease_end_date"):
        assert_uniform(actual[name], AS_OF, AS_OF + timedelta(3650))
    for dates in (
        actual["value_date"],
        actual["dob"],
        map(date.fromisoformat, actual["updated_by"]),
    ):
        assert_uniform(dates, MIN_DATE, AS_OF)
    assert_independent(
        [day.year for day in actual["value_date"]], [day.year for day in actual["dob"]]
    )


def test_timestamps_times_and_intervals(run):
    actual = run(values.generate_times)
    for name in ("created_at", "expiry_date_time"):
        assert_uniform(actual[name], datetime(2010, 1, 1), datetime(2024, 1, 1))
    assert_proportions(
        actual["cutoff"],
        [f"{hour:02d}:{minute:02d}:00" for hour in range(24) for minute in range(60)],
    )
    assert_proportions(actual["hold_for"], [f"{days} days" for days in range(1, 366)])


def test_amounts_and_rates_fit_declared_precision(run):
    actual = run(values.generate_amounts_and_rates)
    for name in ("amount", "closing_bal", "rate_value"):
        assert_uniform(actual[name], 100, 5_000_000, decimals=2)
    assert_uniform(actual["price"], 100, 999.99, decimals=2)
    for name in ("interest_rate", "spread"):
        assert_uniform(actual[name], 0.001, 25, decimals=6)
    assert all(round(value, 2) == value for value in actual["closing_bal"])


def test_counts_terms_and_flags(run):
    actual = run(values.generate_counts_terms_flags)
    for name in ("qty", "account_no", "curr_no"):
        assert_proportions(actual[name], range(1, 1000))
    assert_proportions(actual["tenor"], [1, 3, 6, 12, 24, 36, 60, 120])
    assert_proportions(actual["active"], "YN")
    assert_proportions(
        zip(actual["m"], actual["s"]),
        [(m, s) for m in range(1, 11) for s in range(1, 11)],
    )


def test_numeric_ranges_are_inferred_from_data_types(run):
    actual = run(values.generate_typed_numbers)
    for name in ("big", "mid"):
        assert_uniform(actual[name], 1, 2**31 - 1)
    assert_uniform(actual["small"], 1, 32767)
    assert_uniform(actual["score"], 0, 999, decimals=3)
    assert_uniform(actual["whole"], 0, 9999)
    assert_uniform(actual["quantity"], 0, 9_999_999, decimals=2)
    assert_proportions(actual["ok"], [True, False])


def test_text_format_depends_on_declared_length(run):
    actual = run(values.generate_text_values)
    assert all_match(SENTENCE_PATTERN, actual["note"])
    assert_proportions([len(note.split()) for note in actual["note"]], range(3, 9))
    assert all_match("[A-Z]{4}", actual["code"]) and all_match(
        "[A-Z]{6}", actual["tag"]
    )
    for position in range(6):
        assert_proportions(
            [tag[position] for tag in actual["tag"]], string.ascii_uppercase
        )
        assert_proportions(
            [doc[position] for doc in actual["doc"]], string.ascii_letters
        )
    assert all_match("[a-z]+", actual["label"]) and len(set(actual["label"])) >= 50
    assert all_match("[A-Za-z]+( [a-z]+){2,6}", actual["title"]) and all_match(
        "[A-Za-z]{6}", actual["doc"]
    )


def test_uuid_binary_json_and_ip_values_are_well_formed(run):
    actual = run(values.generate_technical_values)
    assert all_match(UUID4_PATTERN, actual["token"])
    assert (
        len(set(actual["token"]))
        == len(set(actual["raw_bytes"]))
        == len(actual["row_no"])
    )
    assert {len(raw) for raw in actual["raw_bytes"]} == {16}
    assert_proportions(b"".join(actual["raw_bytes"]), range(256))
    payloads = [json.loads(payload) for payload in actual["payload"]]
    assert all(
        set(payload) == {"key", "value"} and payload["key"].isalpha()
        for payload in payloads
    )
    assert_proportions([payload["value"] for payload in payloads], range(1, 1000))
    assert len({ipaddress.IPv4Address(address) for address in actual["ip"]}) > 1000


def test_each_domain_uses_its_own_value_lists(spark, data_dir, size_of):
    by_domain = defaultdict(list)
    for domain, *row in rows_of(values.switch_domain_profile(spark, data_dir)):
        by_domain[domain].append(row)
    assert {len(rows) for rows in by_domain.values()} == {size_of("bank_account")}
    bank, farm, unknown = (
        list(zip(*by_domain[name]))
        for name in ("retail_bank", "farm_supply", "no_such_domain")
    )
    assert set(bank[1]) == {"UNSEEN"}
    assert_proportions(farm[1], ["SOWN", "BAGGED", "SHIPPED"])
    assert_proportions(farm[2], ["COARSE", "FINE", "PELLET"])
    assert_proportions(farm[3], [25, 50, 1000])
    assert all_match("[A-Z]{6}", bank[2] + unknown[1] + unknown[2])
    assert_uniform(unknown[3], 1, 999)


def test_dictionary_values_use_first_matching_entry(spark, data_dir, size_of):
    value_counts, entries = defaultdict(dict), {}
    for _, table, column, choice, *entry, count in rows_of(
        values.generate_dictionary_values(spark, data_dir)
    ):
        value_counts[table, column][choice] = count
        entries[table, column] = tuple(entry)
    num_rows = size_of("bank_customer")
    assert {sum(counts.values()) for counts in value_counts.values()} == {num_rows}
    assert entries["card_order_details", "order_status"] == ("table", 29)
    assert entries["bank_account_details", "posting_restrict"] == ("table", 23)
    assert entries["card_order_details", "post_sub_type"] == ("suffix", 4)
    assert entries["card_order_details", "zip_priority"] == ("substring", 1)
    assert set(value_counts["card_order", "courier"]) == {
        "VELPOST",
        "KRAVAN",
        "ØSSBÜDÉN",
    }
    assert set(value_counts["card_order", "lead_days"]) == {"2", "5", "10"}
    assert_count_near(
        value_counts["card_order_details", "finish"]["MATT"], num_rows / 2
    )
    assert_count_near(
        value_counts["card_order_details", "finish"]["metal "], num_rows / 4
    )
    unmatched_columns = [
        ("card_order", name) for name in ("zip_code", "ship_method", "renewal_date")
    ]
    assert not {
        *unmatched_columns,
        ("card_order_details", "memo_type"),
        ("bank_company", "local_currency"),
    } & set(value_counts)


def test_bundled_banking_values(spark, data_dir, size_of):
    value_counts = defaultdict(dict)
    for table, column, choice, _, _, count in rows_of(
        values.generate_banking_values(spark, data_dir)
    ):
        value_counts[table, column][choice] = count
    assert {sum(counts.values()) for counts in value_counts.values()} == {
        size_of("bank_customer")
    }
    assert (
        value_counts["fx_desk", "dealing_ccy"]["EUR"] > 0
        and value_counts["payment_order", "send_channel"]["ATM"] > 0
    )
