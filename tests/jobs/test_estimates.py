"""Check that approximate jobs stay within their error bounds, using exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from collections import Counter

from standin.jobs import profiles
from tests.support import assert_count_near, rows_of


def finite_values(sql, table, column):
    return [
        x
        for (x,) in sql(
            f"SELECT {column}::DOUBLE AS x FROM {table} WHERE isfinite(x) ORDER BY x"
        )
    ]


def rank_error(sorted_values, value, target_rank):
    min_rank = bisect_left(sorted_values, value)
    max_rank = bisect_right(sorted_values, value) - 1
    assert min_rank <= max_rank
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_sample_is_unbiased_subset_of_table(spark, data_dir, sql):
    df = profiles.sample_table(spark, data_dir)
    sample = rows_of(df)
    source_rows = sql(f"SELECT {', '.join(df.columns)} FROM bank_atm_transaction")
    assert Counter(sample) <= Counter(source_rows)
    fraction = round(500_000 / len(source_rows), 2) / 100
    for key_fn in (lambda row: None, lambda row: row[3], lambda row: row[2].date()):
        sample_counts = Counter(map(key_fn, sample))
        for group, source_count in Counter(map(key_fn, source_rows)).items():
            assert_count_near(sample_counts[group], source_count * fraction)


def test_sampled_profile_approximates_full_table(spark, data_dir, sql, size_of):
    rows = rows_of(profiles.profile_database_sampled(spark, data_dir))
    assert len(rows) == 75
    for (
        table,
        column,
        total,
        percent,
        sample_size,
        null_rate,
        _,
        _,
        p25,
        p75,
        _,
    ) in rows:
        assert (total, percent) == (
            size_of(table),
            100 if total <= 10_000 else round(500_000 / total, 2),
        )
        assert_count_near(sample_size, total * percent / 100)
        tolerance = 0 if percent == 100 else 3
        assert (
            abs(null_rate - size_of(f"{table} WHERE {column} IS NULL") / total)
            <= tolerance / sample_size**0.5
        )
        if p25 is not None:
            values = finite_values(sql, table, column)
            max_rank_error = (
                tolerance * len(values) / (sample_size * (1 - null_rate)) ** 0.5
            )
            assert rank_error(values, p25, len(values) // 4) <= max_rank_error
            assert rank_error(values, p75, 3 * len(values) // 4) <= max_rank_error


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, sql):
    rows = rows_of(profiles.approx_quartiles(spark, data_dir))
    assert len(rows) == 13
    for table, column, count, p25, p75 in rows:
        values = finite_values(sql, table, column)
        assert count == len(values)
        assert (
            max(
                rank_error(values, p25, count / 4),
                rank_error(values, p75, 3 * count / 4),
            )
            <= count / 1000 + 1
        )


def test_approx_cardinality_is_exact_up_to_categorical_threshold(spark, data_dir, sql):
    rows = rows_of(profiles.approx_cardinality(spark, data_dir))
    assert {row[2] for row in rows} == {"null_only", "categorical", "high_cardinality"}
    for table, column, kind, count, estimate in rows:
        [(non_null_count, distinct_count)] = sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert count == non_null_count
        assert kind == (
            "high_cardinality"
            if distinct_count > 50
            else "categorical" if distinct_count else "null_only"
        )
        assert abs(estimate - distinct_count) <= (
            0.05 * distinct_count if distinct_count > 50 else 0
        )


def test_approx_top_values_include_all_frequent_values(spark, data_dir, sql):
    rows = rows_of(profiles.approx_top_values(spark, data_dir))
    for column in ("merchant_id", "narrative"):
        counts = dict(
            sql(
                f"SELECT {column} AS x, count(*) FROM bank_atm_transaction WHERE x IS NOT NULL GROUP BY x"
            )
        )
        top_values, total = [row[2:] for row in rows if row[0] == column], sum(
            counts.values()
        )
        assert len(dict(top_values)) == 50 and top_values == sorted(
            top_values, key=lambda item: (-item[1], item[0])
        )
        assert all(
            abs(estimate - counts[value]) <= total / 5000
            for value, estimate in top_values
        )
        max_omitted_count = max(
            count for value, count in counts.items() if value not in dict(top_values)
        )
        assert (
            max_omitted_count
            <= min(counts[value] for value, _ in top_values) + total / 2500
        )
