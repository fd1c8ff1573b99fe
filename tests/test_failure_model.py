"""Failure prediction: features look only backwards, and a clear signal is learned."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cyclewatch.operators import failure_model as fm
from cyclewatch.schemas import TABLES

T0 = dt.datetime(2026, 3, 2)


def _attempts(spark, outcomes_by_source):
    rows = []
    for src, outcomes in outcomes_by_source.items():
        for seq, ok in enumerate(outcomes, start=1):
            rows.append((src, seq, T0 + dt.timedelta(minutes=10 * seq), ok,
                         None if ok else "failed", 100))
    return spark.createDataFrame(rows, TABLES["job_attempts"])


def _empty(spark, name):
    return spark.createDataFrame([], TABLES[name])


def test_features_use_only_earlier_attempts(spark):
    outcomes = [True, False, False, True, False, True, True, False]
    feats = fm.attempt_features(_attempts(spark, {"s": outcomes}),
                                _empty(spark, "app_log_lines"),
                                _empty(spark, "probe_responses"), recent=3)
    got = {r.seq: r for r in feats.collect()}
    for seq, ok in enumerate(outcomes, start=1):
        row = got[seq]
        before = outcomes[:seq - 1]
        assert row.label == (0 if ok else 1)
        assert row.prev_failed == (1.0 if before and not before[-1] else 0.0)
        last3 = before[-3:]
        share = sum(not o for o in last3) / len(last3) if last3 else 0.0
        assert abs(row.recent_fail_share - share) < 1e-12
        past = sum(not o for o in before) / len(before) if before else 0.0
        assert abs(row.past_fail_share - past) < 1e-12
        assert row.master_unknown == 1.0


def test_held_out_accuracy_beats_majority_on_a_clear_signal(spark):
    rng = random.Random(5)
    # Made up for the test: flaky jobs fail 90% of the time, steady ones 10%.
    data = {f"flaky{i}": [rng.random() < 0.1 for _ in range(60)] for i in range(4)}
    data.update({f"steady{i}": [rng.random() < 0.9 for _ in range(60)] for i in range(4)})
    feats = fm.attempt_features(_attempts(spark, data), _empty(spark, "app_log_lines"),
                                _empty(spark, "probe_responses"))
    train, test = fm.time_split(feats)
    report = fm.evaluate(fm.fit_failure_model(train), test, "test").first()
    assert report.accuracy > report.majority_accuracy + 0.2
    assert report.auc > 0.8


def test_score_equals_the_fitted_model(spark):
    from pyspark.ml.linalg import Vectors

    rng = random.Random(11)
    # Made up for the test: a mix of flaky and steady jobs.
    data = {f"j{i}": [rng.random() < (0.3 if i % 2 else 0.8) for _ in range(30)]
            for i in range(6)}
    feats = fm.attempt_features(_attempts(spark, data), _empty(spark, "app_log_lines"),
                                _empty(spark, "probe_responses"))
    model = fm.fit_failure_model(feats)
    scaler, lr = model.stages[1], model.stages[2]
    stds = scaler.std.toArray()
    for row in fm.score(model, feats).collect():
        scaled = [row[f] / s if s > 0 else 0.0 for f, s in zip(fm.FEATURES, stds)]
        want = lr.predictProbability(Vectors.dense(scaled))[1]
        assert abs(row.p_fail - want) < 1e-9
        assert row.prediction == (1 if want > 0.5 else 0)



@pytest.mark.parametrize("folder", ["small", "odd"])
def test_failure_scores_cover_every_attempt_once(spark, request, folder):
    from cyclewatch.plans import retry_plans
    from cyclewatch.sources.tables import read_table

    tables_dir = request.getfixturevalue(folder)
    outcome = {}
    for r in read_table(spark, tables_dir, "job_attempts").collect():
        outcome.setdefault((r.source, r.seq), (r.ok, r.started_at))
    got = retry_plans.attempt_failure_scores(spark, tables_dir).collect()
    assert sorted((r.source, r.seq) for r in got) == sorted(outcome)
    for r in got:
        ok, started = outcome[(r.source, r.seq)]
        assert r.failed == (0 if ok else 1)
        assert r.started_at == started
        assert 0.0 < r.p_fail < 1.0
        assert r.prediction == (1 if r.p_fail > 0.5 else 0)
    train = [r.started_at for r in got if r.split == "train"]
    test = [r.started_at for r in got if r.split == "test"]
    assert train and test and max(train) < min(test)
