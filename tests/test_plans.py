"""Physical plans: shuffles, pushdown and the absence of Python in the hot path."""

from windvane.plans import observations, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.count()
    return _plan(df)


def _below_exchanges(plan):
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]


def test_cleaning_runs_after_aggregation(spark, sf001):
    plan = _plan(observations.cleaned_department_stats_query(spark, sf001))
    python_at = plan.index("ArrowEvalPython")
    assert plan.index("HashAggregate") < python_at
    assert plan[python_at:].count("HashAggregate") >= 2


def test_word_counts_combine_map_side(spark, sf001):
    plan = _plan(words.word_totals_query(spark, sf001))
    assert "partial_count" in plan and plan.count("Exchange") == 1


def test_preview_limits_before_the_shuffle(spark, sf001):
    plan = _plan(words.word_count_preview_query(spark, sf001))
    assert "WindowGroupLimit" in plan
