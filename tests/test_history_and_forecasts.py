"""Authors' records, forecasts and feature importance against direct computations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from postlens.operators.history import earlier_totals
from postlens.operators.least_squares import find_scaling, product_sums, solve
from postlens.plans import history, reports
from postlens.sources.tables import read_table


def least_squares(train, label, test):
    """Predictions for ``test``, and whether the rows of ``train`` determine them."""
    varying = [i for i in range(train.shape[1]) if len(set(train[:, i])) > 1]
    centre = train[:, varying].mean(0)
    width = train[:, varying].std(0)
    design = lambda rows: np.column_stack([np.ones(len(rows)), (rows[:, varying] - centre) / width])
    found, _, rank, _ = np.linalg.lstsq(design(train), label, rcond=1e-9)
    return design(test) @ found, rank == len(varying) + 1


def test_earlier_rows_of_a_common_key(spark):
    rng = np.random.default_rng(5)
    # Half of all rows have one key; times repeat, and some lie before 1970.
    rows = [("a" if rng.random() < 0.5 else f"k{rng.integers(9)}", int(rng.integers(-200_000, 400_000) // 50 * 50), int(rng.integers(99))) for _ in range(1500)]
    found = earlier_totals(spark.createDataFrame(rows, "k string, t long, v long").repartition(7), ["k"], "t", "v").collect()
    assert len(found) == len({(k, t) for k, t, _ in rows})
    for key, time, count, mean, last in found:
        before = [(t, v) for k, t, v in rows if k == key and t < time]
        assert count == len(before) and last == max((t for t, _ in before), default=None)
        assert mean == (pytest.approx(np.mean([v for _, v in before])) if before else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_forecasts(spark, tables_root, scratch, folder):
    posts = history.forecast_input(read_table(spark, os.path.join(tables_root, folder), "submissions"))
    output = os.path.join(scratch, f"forecasts-{folder}")
    found = {r["month"]: r for r in history.monthly_forecast_errors(posts, output).collect()}
    table = posts.toPandas()
    months = sorted(set(table["month"]))
    assert sorted(found) == months[1:]
    for month in months[1:]:
        train, test = table[table["month"] < month], table[table["month"] == month]
        guess, determined = least_squares(*(t.to_numpy(float) for t in (train[history.KNOWN_AT_POSTING], train["score"], test[history.KNOWN_AT_POSTING])))
        assert determined
        error = guess - test["score"]
        want = [len(train), len(test), np.sqrt((error**2).mean()), error.abs().mean(), (test["score"] - train["score"].mean()).abs().mean()]
        assert list(found[month][1:]) == pytest.approx(want, rel=1e-7)
    assert spark.read.option("header", True).csv(output).columns == ["month", "score", "prediction"]
    assert spark.read.option("header", True).csv(output).count() == (table["month"] > months[0]).sum()


def test_forecast_that_earlier_months_do_not_determine(spark, scratch):
    # Two rows can't settle an intercept and two slopes; eight rows can. The rest is constant.
    rows = [(1, 5, 1, 3), (1, 9, 2, 5)] + [(2, i * i % 7, i, i % 3) for i in range(6)] + [(4, 3, 3, 1)]
    posts = spark.createDataFrame([(m, s, d, h, 1, 0, 10, 0, 0.0) for m, s, d, h in rows], ", ".join(["month int", "score long", *[f"{c} double" if c == "earlier_mean_score" else f"{c} int" for c in history.KNOWN_AT_POSTING]]))
    found = {r["month"]: r for r in history.monthly_forecast_errors(posts, os.path.join(scratch, "few")).collect()}
    assert list(found[2][1:5]) == [2, 6, None, None] and found[2]["baseline_mae"] is not None
    assert found[4]["train_rows"] == 8 and found[4]["mae"] is not None
    assert history.monthly_forecast_errors(posts.limit(0), os.path.join(scratch, "none")).count() == 0


def test_dependent_features_share_their_influence(spark):
    rows = spark.createDataFrame([("all", float(i), 2.0 * i + 1, 3.0 * i + i % 2) for i in range(20)], "g string, a double, b double, y double")
    scaling = find_scaling(rows, ["a", "b", "y"])
    sums = product_sums(rows, scaling, "g")["all"]
    both, one = solve(sums, scaling, ["a", "b"], "y"), solve(sums, scaling, ["a"], "y")
    assert not both.determined and one.determined
    assert sum(both.coefficients.values()) == pytest.approx(one.coefficients["a"])


def test_words_of_odd_titles(spark):
    # Titles made up for this test.
    titles = {
        "(What's up?!": {"what's", "up"},
        "Re-read? re-READ \U0001f600 --": {"re-read"},
        "été, naïve ⅓ x": {"été", "naïve", "⅓", "x"},
        "a b\u0085c\td": {"a", "b", "c", "d"},
        "": set(),
    }
    rows = [("s", t, i) for i, t in enumerate(titles)] + [("low", "up", 0), ("low", None, 0)]
    found = reports.title_word_success(spark.createDataFrame(rows, "subreddit string, title string, score long")).collect()
    assert {r["word"] for r in found if r["subreddit"] == "s"} == set.union(*titles.values())
    by_key = {(r["subreddit"], r["word"]): r for r in found}
    # The mean is 10 / 7; three of the five posts of "s" lie above it.
    assert tuple(by_key["s", "x"])[2:] == (1, 1, 2.0, pytest.approx(5 / 3))
    assert tuple(by_key["s", "up"])[2:] == (1, 0, 0.0, 0.0)
    assert by_key["low", "up"]["lift"] is None
