from pyspark.sql import functions as F

from shelfcut.operators import ladders


def scored_around(spark, opt):
    """Every three-cut ladder with first cut 15..45, scored so that ``opt`` is best (made-up scores)."""
    rows = []
    for lad in ladders.ladder_dimension_rows():
        if len(lad) == 3 and 15 <= lad[0] <= 45:
            score = 1000.0 - sum(abs(a - b) for a, b in zip(lad, opt))
            rows.append(("k", 3, list(lad), 25 <= lad[0] <= 45, score, score))
    return spark.createDataFrame(rows, "key string, md_count int, ladder array<int>, legit boolean, "
                                       "net_rev double, peak_net double")


def test_scenario_selection_survives_task_prefilter():
    import numpy as np

    from shelfcut.operators.scoring import what_if_candidates

    opt = (30, 60, 80)
    lads = [lad for lad in ladders.ladder_dimension_rows() if len(lad) == 3 and 15 <= lad[0] <= 45]
    cuts = np.array([list(l) + [0, 0] for l in lads])
    score = np.array([1000.0 - sum(abs(a - b) for a, b in zip(l, opt)) for l in lads])
    legit = (cuts[:, 0] >= 25) & (cuts[:, 0] <= 45)
    item = np.zeros(len(lads), dtype=np.int64)
    keep = what_if_candidates(item, cuts, np.array([3]), score, legit, 1, 15, exact=False)
    kept = {tuple(c[:3]) for c in cuts[keep]}
    assert opt in kept and (35, 60, 80) in kept and (25, 55, 75) in kept and (35, 65, 80) in kept
    assert len(kept) < len(lads) / 4


def test_grid_has_nineteen_labelled_slots(spark):
    from shelfcut.operators import whatif

    grid = whatif.scenario_grid(spark.createDataFrame([("k",)], "key string")).collect()
    assert len(grid) == 19
    ids = {(r.scenario, r.depth): (r.scenario_id, r.slot) for r in grid}
    assert ids[(0, 0)] == ("Optimal", 0)
    assert ids[(2, -10)] == ("Scenario 2[-10%]", 8)
    assert ids[(1, 5)] == ("Scenario 1[5%]", 4)
    assert ids[(3, 15)][1] == 18


def test_imputation_fills_every_slot(spark):
    from shelfcut.operators import whatif

    grid = whatif.scenario_grid(spark.createDataFrame([("k",)], "key string"))
    matched = spark.createDataFrame(
        [("k", 0, 0, [30], 10.0), ("k", 1, 5, [35], 9.0)],
        "key string, scenario int, depth int, ladder array<int>, peak_net double")
    out = whatif.impute_scenarios(grid, matched, ["ladder", "peak_net"]).collect()
    assert len(out) == 19
    assert sum(not r.is_imputed for r in out) == 2
    assert all(r.ladder == [30] for r in out if r.is_imputed)
    assert F is not None


def test_ladders_are_summarised_in_the_task_that_projects_them(spark, small):
    from shelfcut.operators import projection
    from shelfcut.plans import common

    names = ["key", "ladder", "slots", "final_net", "peak_net", "tot_cost", "gma_final", "salvage", "stages", "weeks"]
    apart = projection.summarise(projection.project_ladders(common.saved_items(spark, small)))
    together = projection.summarise_items(common.projection_items(spark, small))
    rows = lambda df: sorted(map(str, df.select(names).collect()))
    assert rows(together) == rows(apart) != []
    assert together._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
