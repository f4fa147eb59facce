from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import as_multiset, finals
from titlebook.operators.cleanse import rename
from titlebook.operators.sketches import frequent_values
from titlebook.reports import estimates
from titlebook.reports.standings import titles_per_area


def test_distinct_winners_at_each_rollup_level(tmp_path):
    winners = [(1979, "Old"), (1979, "A"), (1979, ""), (1971, "B"), (-1, "B"), (0, "C")]
    results_df = finals(
        (*winner, "Z") for winner in [*winners, (None, "D"), (1979, None)]
    )
    report_df = estimates.approx_distinct_winners(
        results_df, {"Old": "A"}, str(tmp_path / "summaries")
    )
    seasons = [("season", 1979, 3, 2), ("season", 1971, 1, 1), ("season", -1, 1, 1)]
    decades = [("decade", 1970, 4, 3), ("decade", -10, 1, 1), ("decade", 0, 1, 1)]
    assert as_multiset(report_df) == as_multiset(
        [*seasons, ("season", 0, 1, 1), *decades, ("all", 0, 6, 4)]
    )


def test_merged_sketches_estimate_distinct_count_within_five_percent(spark):
    def build_sketches(start_id):
        names_df = spark.range(start_id, start_id + 200_000).select(
            col("id").cast("string")
        )
        return estimates.season_summaries(
            names_df.toDF("champion").withColumn("season", lit(7)), {}
        )

    for row in estimates.estimate_distinct_winners(
        build_sketches(0).union(build_sketches(100_000))
    ).collect():
        assert row.titles == 400_000
        assert row.champions == pytest.approx(300_000, rel=0.05)


@pytest.mark.parametrize("tasks", [1, 100])
def test_finds_frequent_champions_when_cardinality_exceeds_sketch_capacity(
    spark, tasks
):
    row_count, slot = 1_000_000, col("id") % 10_000
    champion = (
        when(slot < 3000, "dominant")
        .when(slot < 3010, "Old")
        .when(slot < 3020, "just enough")
        .when(slot < 3029, "too few")
        .otherwise(col("id").cast("string"))
    )
    results_df = spark.range(row_count, numPartitions=tasks).select(
        champion.alias("champion")
    )
    approx_counts = dict(
        estimates.approx_frequent_champions(
            results_df, {"Old": "just enough"}
        ).collect()
    )
    assert approx_counts == pytest.approx(
        {"dominant": 300_000, "just enough": 2000}, abs=0.0005 * row_count
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_frequent_champions_satisfy_error_bounds(request, data):
    tables = request.getfixturevalue(data)
    results_df = tables["finals"]
    aliases_df = tables["team_aliases"]
    renamed_df = rename(
        results_df.select("champion").dropna(), ["champion"], aliases_df
    )
    exact_counts = Counter(row.champion for row in renamed_df.collect())
    approx_counts = dict(
        estimates.approx_frequent_champions(results_df, aliases_df).collect()
    )
    error_bound = 0.001 * exact_counts.total()
    assert {
        name for name, titles in exact_counts.items() if titles >= 2 * error_bound
    } <= set(approx_counts)
    assert all(
        exact_counts[name] >= error_bound >= abs(titles - exact_counts[name])
        for name, titles in approx_counts.items()
    )


def test_frequent_values_requires_error_less_than_share(spark):
    with pytest.raises(ValueError, match="error < share"):
        frequent_values(spark.range(1), "id", share=0.01, error=0.01)


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_quantiles_are_within_rank_error_bound(request, data):
    tables = request.getfixturevalue(data)
    counts_by_area = defaultdict(list)
    for row in (
        titles_per_area(tables["finals"], tables.rules()).orderBy("titles").collect()
    ):
        counts_by_area[row.area].append(row.titles)

    quantiles = estimates.approx_title_quantiles(
        tables["finals"], tables.rules()
    ).collect()
    assert len(quantiles) == 5 * len(counts_by_area)
    for area, percentile, team_count, titles in quantiles:
        assert team_count == len(counts_by_area[area])
        ranks = [
            rank
            for rank, count in enumerate(counts_by_area[area], start=1)
            if count == titles
        ]
        assert (
            min(abs(rank - team_count * percentile / 100) for rank in ranks)
            <= 0.005 * team_count + 1
        )
