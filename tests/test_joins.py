"""Check the interval and as-of joins against nested-loop references, with and without hot keys."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError
from riskcard.operators import joins, points
from riskcard.operators.bin_joins import score_by_card_table
from riskcard.operators.frames import create_local_df
from riskcard.operators.joins import as_of_join, interval_join
from riskcard.plans.lender import APPLICATION_ID_COL, FEATURE_NAMES, LenderTables
from riskcard.plans.monitoring import decision_replay
from riskcard.plans.scoring_sql import SCORE_FROM_POINTS
from tests.support import assert_matches_sql, write_derived_tables, settings

INTERVALS_SCHEMA = (
    "key int, name int, lower_bound double, upper_bound double, "
    "includes_lower boolean, includes_upper boolean"
)
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(params=["small", "hot"])
def any_size(request, monkeypatch):
    if request.param == "hot":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 60)


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def holds(interval: tuple, value: float | None) -> bool:
    *_, lower, upper, includes_lower, includes_upper = interval
    if value is None or math.isnan(value):
        return False
    meets_lower_bound = (
        lower is None or lower < value or (includes_lower and lower == value)
    )
    return meets_lower_bound and (
        upper is None or value < upper or (includes_upper and value == upper)
    )


def test_interval_join_matches_nested_loop(spark, any_size):
    rng = random.Random(1)
    keys = [1, 1, 1, 2, 3, None]
    edge_values = [None, math.inf, -math.inf, -0.0]
    rows = [(rng.choice(keys), i, rng.randint(-60, 60) / 2) for i in range(400)]
    rows += [(1, -1, value) for value in [*edge_values, math.nan, 3.0, 3.0]] + [
        (9, -2, 0.0)
    ]
    bounds = [
        (low := rng.randint(-25, 25), low + rng.randint(-1, 3)) for _ in range(300)
    ]
    bounds += [
        (low, high) for low in [*edge_values, 20] for high in [*edge_values, -20]
    ]
    intervals = [
        (rng.choice(keys), name, *pair, rng.random() < 0.5, rng.random() < 0.5)
        for name, pair in enumerate(bounds)
    ]
    expected = Counter()
    for key, row_id, value in rows:
        matched_names = [
            i[1]
            for i in intervals
            if key is not None and i[0] == key and holds(i, value)
        ]
        expected.update((row_id, name) for name in matched_names or [None])

    values_df = create_local_df(spark, rows, "key int, id int, value double")
    joined_df = interval_join(
        values_df,
        create_local_df(spark, intervals, INTERVALS_SCHEMA),
        ["key"],
        "value",
        "left",
    )
    assert Counter((row.id, row.name) for row in joined_df.collect()) == expected
    assert "NestedLoop" not in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("version", [None, "revision"])
def test_as_of_join_matches_nested_loop(spark, any_size, version):
    rng = random.Random(2)

    def sample_key_and_time() -> tuple:
        key = rng.choice([1, 1, 1, 2, None, rng.randrange(40)])
        return key, rng.choice([50, None, *rng.sample(range(100), 4)])

    rows = [(*sample_key_and_time(), i // 2) for i in range(500)] + [(1, 50, 0)] * 3
    history = [
        (*sample_key_and_time(), rng.choice([None, *range(90)]), i % 7)
        for i in range(200)
    ] * 2

    def get_sort_key(entry: tuple) -> tuple:
        _, known_at, revision, note = (
            -1 if value is None else value for value in entry
        )
        return revision if version else known_at, known_at, revision, note

    expected = Counter()
    for key, time, row_id in rows:
        candidates = [
            e
            for e in history
            if None not in (key, time, e[1]) and e[0] == key and e[1] <= time
        ]
        expected[
            key,
            time,
            row_id,
            *max(candidates, key=get_sort_key, default=(None,) * 4)[1:],
        ] += 1
    joined_df = as_of_join(
        create_local_df(spark, rows, "key int, time long, id int"),
        create_local_df(spark, history, "key int, known long, revision int, note int"),
        ["key"],
        "time",
        "known",
        version,
    )
    assert Counter(map(tuple, joined_df.collect())) == expected


def test_as_of_join_one_row_per_key_handles_nulls_and_duplicate_history(
    spark, any_size
):
    left_df = create_local_df(
        spark, [(1, 5), (2, None), (None, 5), (3, 5), (4, 5)], "key int, time long"
    )
    history_rows = [
        (1, 5, 2),
        (1, 4, 1),
        (1, 6, 3),
        (2, 0, 1),
        (None, 0, 1),
        (3, None, 1),
    ] * 40
    history_df = create_local_df(
        spark, history_rows, "key long, known long, revision int"
    )
    joined_df = as_of_join(
        left_df, history_df, ["key"], "time", "known", "revision", one_row_per_key=True
    )
    unmatched = [(*row, None, None) for row in [(2, None), (None, 5), (3, 5), (4, 5)]]
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        [(1, 5, 5, 2), *unmatched]
    )
    assert joined_df.dtypes[:2] == left_df.dtypes
    assert (
        as_of_join(left_df, history_df.limit(0), ["key"], "time", "known").count() == 5
    )


def test_as_of_join_works_without_join_keys(spark):
    left_df = spark.range(3).toDF("time")
    history_df = spark.range(1, 2).toDF("known")
    joined_df = as_of_join(left_df, history_df, [], "time", "known")
    assert sorted(joined_df.collect()) == [(0, None), (1, 1), (2, 1)]


def test_as_of_join_pre_aggregates_history_only_for_hot_keys(spark):
    left_df = spark.range(10).selectExpr("id key", "1L time")
    for key_expr, is_pre_aggregated in [("id", False), ("if(id % 5 = 0, 0, id)", True)]:
        history_df = spark.range(50_000).selectExpr(f"{key_expr} key", "0L known")
        joined_df = as_of_join(left_df, history_df, ["key"], "time", "known")
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Aggregate" in plan) == is_pre_aggregated
        assert joined_df.where("key = 0").collect() == [(0, 1, 0)]


def test_skewed_key_and_timestamp_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    left_df = spark.range(40_000).selectExpr(
        "id", "1 key", "if(id % 2 = 0, 7, id) time"
    )
    history_df = spark.range(0, 40_000, 10).selectExpr("1 key", "id known")
    intervals_df = history_df.limit(1).selectExpr(
        "key", "0D lower_bound", "1e9 upper_bound"
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = as_of_join(left_df, history_df, ["key"], "time", "known")
        assert (
            get_max_partition_size(joined_df.where("known = time - time % 10").cache())
            < 10_000
        )
        assert joined_df.where("known = time - time % 10").count() == 40_000
        assert (
            get_max_partition_size(
                interval_join(left_df, intervals_df, ["key"], "time")
            )
            < 10_000
        )


def test_as_of_join_rejects_conflicting_column_names(spark):
    df = spark.range(1).selectExpr("id", "id time")
    with pytest.raises(InvalidInputError, match="Both sides of the join have time"):
        as_of_join(df, df, ["id"], "time", "time")


def test_scoring_200_scorecards_together_matches_individual_scores(
    spark, awkward, tmp_path
):
    cards_sql = """SELECT * EXCLUDE i REPLACE (card_name || i AS card_name, points + i / 7 AS points)
                FROM (SELECT *, unnest(range(100)) AS i FROM points_cards)"""
    sampled_forms_sql = "FROM applicant_forms WHERE hash(application_id) % 10 = 0"
    data_dir = write_derived_tables(
        awkward, tmp_path, points_cards=cards_sql, applicant_forms=sampled_forms_sql
    )
    lender = LenderTables(spark, data_dir)
    validated_cards = points.validate_points_cards(
        lender.table("points_cards"), FEATURE_NAMES
    )
    scores_df = score_by_card_table(
        lender.applications(), validated_cards, FEATURE_NAMES, [APPLICATION_ID_COL]
    )
    assert_matches_sql(scores_df.cache(), data_dir, SCORE_FROM_POINTS)
    assert scores_df.select("card_name").distinct().count() == 200


def test_replay_handles_duplicates_and_null_keys_timestamps_and_revisions(
    spark, tiny, tmp_path
):
    # The IDs, revisions and timestamps are synthetic.
    forms_sql = """SELECT form.* REPLACE (
                   id::BIGINT AS application_id, nth AS revision, day::TIMESTAMP AS received_at)
               FROM (FROM applicant_forms LIMIT 1) form,
                    (VALUES (1, 1, '2020-01-01'), (1, 1, '2020-01-01'), (1, 2, NULL),
                            (2, NULL, NULL), (NULL, 3, '2020-01-01')) odd(id, nth, day)"""
    decisions_sql = """SELECT decision.* REPLACE (
                       id::BIGINT AS application_id, TIMESTAMP '2020-06-01' AS decided_at)
                   FROM (FROM decisions LIMIT 1) decision, unnest([1, 1, 2, 3, NULL]) odd(id)"""
    data_dir = write_derived_tables(
        tiny, tmp_path, applicant_forms=forms_sql, decisions=decisions_sql
    )
    replayed_df = decision_replay(spark, data_dir).select(
        APPLICATION_ID_COL,
        "known_revision",
        "latest_revision",
        F.isnotnull("latest_score"),
    )
    unmatched = [(key, None, None, False) for key in (2, 3, None)]
    assert Counter(map(tuple, replayed_df.collect())) == Counter(
        [(1, 1, 2, True), *unmatched]
    )
