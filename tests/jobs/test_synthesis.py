"""Check synthetic data against reference distributions computed from the source tables via DuckDB."""

from collections import Counter
from datetime import date
from statistics import NormalDist

import pytest

from standin.jobs import synthesis
from tests.support import (
    AS_OF,
    assert_independent,
    assert_count_near,
    assert_proportions,
    assert_uniform,
    collect_columns,
    rows_of,
    check_and_drop_nulls,
)

TRANSACTIONS_TABLE = "bank_atm_transaction"


class ReferenceColumn:
    """Source column values and statistics used to validate a synthetic column."""

    def __init__(self, sql, table, column):
        self.all_values = [value for (value,) in sql(f"SELECT {column} FROM {table}")]
        self.values = [value for value in self.all_values if value is not None]
        self.null_rate = 1 - len(self.values) / len(self.all_values)

    def shares(self):
        counts = Counter(self.values)
        top_values = sorted(counts, key=lambda value: (-counts[value], value))[:50]
        return counts if len(counts) <= 50 else Counter(top_values)

    def assert_bell_curve(self, samples):
        finite_values = [
            float(value) for value in self.values if abs(value) < float("inf")
        ]
        low, high = min(finite_values), max(finite_values)
        normal = NormalDist.from_samples(finite_values)
        cdf = [normal.cdf(low + (high - low) * edge / 10) for edge in range(11)]
        p_in_range = cdf[10] - cdf[0]
        p_all_rejected = (1 - p_in_range) ** 10
        expected = {
            n: (1 - p_all_rejected) * (cdf[n + 1] - cdf[n]) / p_in_range
            + p_all_rejected / 10
            for n in range(10)
        }
        assert low <= float(min(samples)) and float(max(samples)) <= high
        assert_proportions(
            [
                min(9, int((float(value) - low) / (high - low) * 10))
                for value in samples
            ],
            expected,
        )


@pytest.fixture
def real(sql):
    return lambda table, column: ReferenceColumn(sql, table, column)


@pytest.mark.parametrize(
    "job", [synthesis.sample_categorical, synthesis.sample_top_values]
)
def test_text_is_sampled_by_frequency_or_from_top_values(
    spark, data_dir, real, size_of, job
):
    actual = collect_columns(job(spark, data_dir))
    assert sorted(actual.pop("row_no")) == list(
        range(1, size_of(TRANSACTIONS_TABLE) + 1)
    )
    for name, samples in actual.items():
        assert_proportions(samples, real(TRANSACTIONS_TABLE, name).shares())
    assert_independent(*list(actual.values())[:2])


def test_numeric_columns_follow_truncated_normal_distribution(spark, data_dir, real):
    actual = collect_columns(synthesis.sample_numeric(spark, data_dir))
    for name in ("interest_rate", "working_balance", "curr_no"):
        real("bank_account", name).assert_bell_curve(actual[name])
    assert all(round(rate, 4) == rate for rate in actual["interest_rate"])


def test_booleans_and_dates(spark, data_dir, real):
    actual = collect_columns(synthesis.sample_booleans_and_dates(spark, data_dir))
    assert_proportions(
        actual["card_present"], real(TRANSACTIONS_TABLE, "card_present").shares()
    )
    dates, timestamps = (
        real(TRANSACTIONS_TABLE, name).values for name in ("value_date", "date_time")
    )
    assert_uniform(actual["value_date"], min(dates), max(dates))
    assert_uniform(
        [ts.date() for ts in actual["date_time"]],
        min(timestamps).date(),
        max(timestamps).date(),
    )


def test_table_matches_profile_except_for_excluded_column(
    spark, data_dir, real, size_of
):
    actual = collect_columns(synthesis.synthesize_from_profile(spark, data_dir))
    assert sorted(actual.pop("account_id")) == list(
        range(1, size_of("bank_account") + 1)
    )
    assert_uniform(actual.pop("customer_id"), 1, size_of("bank_customer"))
    titles = check_and_drop_nulls(actual.pop("account_title"))
    assert all(3 <= len(title.split()) <= 7 and len(title) <= 70 for title in titles)
    assert not set(titles) & set(real("bank_account", "account_title").values)
    for name, values in actual.items():
        reference = real("bank_account", name)
        samples = check_and_drop_nulls(values, reference.null_rate)
        if isinstance(samples[0], (str, bool)):
            assert_proportions(samples, reference.shares())
        elif isinstance(samples[0], date):
            assert_uniform(samples, min(reference.values), max(reference.values))
        else:
            reference.assert_bell_curve(samples)


def test_synthetic_database_preserves_fanout_and_referential_integrity(
    spark, data_dir, real, size_of
):
    actual = collect_columns(synthesis.synthesize_database(spark, data_dir))
    num_customers, num_accounts, num_transactions = map(
        size_of, ("bank_customer", "bank_account", TRANSACTIONS_TABLE)
    )
    expected_accounts = num_customers * (num_accounts // num_customers)
    assert sorted(actual["txn_id"]) == list(
        range(1, expected_accounts * (num_transactions // num_accounts) + 1)
    )
    assert_uniform(actual["account_id"], 1, expected_accounts)
    for table, key, name in [
        (TRANSACTIONS_TABLE, "txn_id", "transaction_type"),
        ("bank_account", "account_id", "account_status"),
        ("bank_customer", "customer_id", "customer_status"),
    ]:
        pairs, reference = set(zip(actual[key], actual[name])), real(table, name)
        assert len(pairs) == len(set(actual[key]))
        assert_proportions([value for _, value in pairs], Counter(reference.all_values))


def test_scenario_overrides_profile(spark, data_dir, real, size_of):
    actual = collect_columns(synthesis.synthesize_with_scenario(spark, data_dir))
    assert sorted(actual.pop("txn_id")) == list(
        range(1, size_of(TRANSACTIONS_TABLE) * 3 // 2 + 1)
    )
    samples = {
        name: check_and_drop_nulls(values, real(TRANSACTIONS_TABLE, name).null_rate)
        for name, values in actual.items()
    }
    assert_proportions(samples["transaction_type"], ["deposit", "withdrawal"])
    assert_uniform(samples["value_date"], date(2023, 12, 2), AS_OF)
    assert_proportions(
        samples["currency"], real(TRANSACTIONS_TABLE, "currency").shares()
    )
    real(TRANSACTIONS_TABLE, "txn_amount").assert_bell_curve(samples["txn_amount"])


def test_revenue_report_accounts_for_every_row(spark, data_dir, real, size_of):
    report = rows_of(synthesis.synthetic_segment_revenue(spark, data_dir))
    segment_counts = real("customer", "c_mktsegment").shares()
    total_customers = size_of("customer")
    total_orders = size_of("orders")
    assert [row[0] for row in report] == sorted(segment_counts)
    assert (sum(row[1] for row in report), sum(row[2] for row in report)) == (
        total_customers,
        total_orders,
    )
    for segment, num_customers, num_orders, revenue in report:
        assert_count_near(num_customers, segment_counts[segment])
        assert_count_near(num_orders, total_orders * num_customers / total_customers)
        assert abs(revenue - 2_500_050 * num_orders) <= 8_700_000 * num_orders**0.5


def test_fidelity_report_measures_distance_from_source(spark, data_dir, real):
    report = {
        name: metrics
        for name, *metrics in rows_of(
            synthesis.synthetic_fidelity_report(spark, data_dir)
        )
    }
    assert len(report) == 7
    for name, (real_null_rate, synthetic_null_rate, distance) in report.items():
        reference = real(TRANSACTIONS_TABLE, name)
        assert real_null_rate == pytest.approx(reference.null_rate)
        assert (
            abs(synthetic_null_rate - real_null_rate)
            <= 3 / len(reference.all_values) ** 0.5
        )
        if isinstance(reference.values[0], (str, bool)):
            counts, weights = Counter(reference.values), reference.shares()
            expected_distance = (
                sum(
                    abs(n / counts.total() - weights[value] / weights.total())
                    for value, n in counts.items()
                )
                / 2
            )
            assert abs(distance - expected_distance) <= 6 / len(reference.values) ** 0.5
    assert report["txn_amount"][2] > 0.3 > report["value_date"][2]
