from pyspark.sql import functions as F

from shelfcut.functions.rounding import int_round, price_round, tenth_round
from shelfcut.operators import decode, snapshot
from tests.rows import history


def test_rounding_rules(spark):
    df = spark.createDataFrame([(2.5,), (2.51,), (-2.5,), (-2.4,), (None,), (12.341,), (12.304,), (0.55,)], "a double")
    out = df.select(int_round(F.col("a")).alias("i"), price_round(F.col("a")).alias("p"),
                    tenth_round(F.col("a")).alias("t")).collect()
    assert [r.i for r in out] == [2, 3, -3, -2, None, 12, 12, 1]
    assert out[5].p == 12.35 and out[6].p == 12.30
    assert out[4].p is None
    assert out[0].t == 2.5 and out[1].t == 2.5


def test_calendar_decoding(spark):
    # Made-up calendars: prefix, missing out week, short tokens, non-digits, NULL.
    rows = [
        dict(key="a", md_count=2, md_week="cal:M1_w30M2_w32Mx_w34"),
        dict(key="b", md_count=2, md_week="M1_w30M2_w32"),
        dict(key="c", md_count=3, md_week="M1_w30M2_w32"),
        dict(key="d", md_count=1, md_week="M1_wxxMx_w40"),
        dict(key="e", md_count=1, md_week=None),
        dict(key="f", md_count=1, md_week="M1_w45Mx_w58M9_w99"),
    ]
    out = {r.key: r for r in decode.decode_calendar(history(spark, rows)).collect()}
    assert out["a"].md_weeks == [30, 32] and out["a"].out_week == 34
    assert out["b"].out_week == 1000
    assert "c" not in out and "d" not in out and "e" not in out
    assert out["f"].md_weeks == [45] and out["f"].out_week == 58


def test_curves_last_key_wins_and_invalid_curves_drop(spark):
    # Made-up curves: repeated key, malformed token, fractional breakage keys.
    rows = [
        dict(key="a", h_dow_fac="junkdow46F1.2dow47F0.0dow46F1.5", oh_breakage="OH0.5B0.4OH1.0B0.6"),
        dict(key="b", h_dow_fac="dow46F1.2dow4.5F1.1", oh_breakage=None, fwk_extra_percent_off="fwk3E1.2"),
    ]
    out = decode.decode_curves(history(spark, rows)).collect()
    got = {(r.key, r.curve, r.k): r.v for r in out}
    assert got[("a", "holiday", 46)] == 1.5
    assert got[("a", "holiday", 47)] == 0.0
    assert got[("a", "breakage", 5)] == 0.4 and got[("a", "breakage", 10)] == 0.6
    assert not any(k[0] == "b" and k[1] == "holiday" for k in got)
    assert got[("b", "lift", 3)] == 1.2


def test_depth_factors(spark):
    rows = [dict(key="a", high_disc_fact="xxhd15x0.97hd20x0.90"), dict(key="b", high_disc_fact=None),
            dict(key="c", high_disc_fact="hd15xN/A")]
    out = decode.decode_depth_factors(history(spark, rows)).collect()
    a = {r.cut: r.factor for r in out if r.key == "a"}
    assert a[15] == 0.97 and a[20] == 0.90 and a[25] == 1.0 and len(a) == 16
    assert all(r.factor == 1.0 for r in out if r.key == "b")
    assert not any(r.key == "c" for r in out)


def test_reject_reasons_in_order(spark):
    # Made-up failing rows, one per reason.
    rows = [
        dict(key="m", md_count=6),
        dict(key="n", md_count=2, reg_price=None),
        dict(key="d", disc=1.0),
        dict(key="c", md_week="M1_w32M2_w30Mx_w34"),
        dict(key="o", md_week="M1_w30M2_w32Mx_w31"),
        dict(key="v", fwk_extra_percent_off="fwk3E0"),
        dict(key="q", oh_breakage="OHxB1"),
        dict(key="x", disc=0.93),
        dict(key="ok"),
    ]
    got = {r.key: r.reason for r in snapshot.item_rejects(history(spark, rows)).collect()}
    assert got == {"m": "md_count", "n": "null_number", "d": "disc", "c": "calendar", "o": "calendar",
                   "v": "curve", "q": "curve", "x": "no_ladder"}


def test_latest_snapshot_keeps_newest(spark):
    from datetime import date, datetime

    rows = [
        dict(key="a", run_date=date(2016, 5, 1), loaded_at=datetime(2016, 5, 1, 6), on_hand=1.0),
        dict(key="a", run_date=date(2016, 5, 8), loaded_at=datetime(2016, 5, 8, 6), on_hand=2.0),
        dict(key="a", run_date=date(2016, 5, 8), loaded_at=datetime(2016, 5, 9, 6), on_hand=3.0),
        dict(key="a", run_date=date(2016, 4, 1), loaded_at=datetime(2016, 6, 1, 6), on_hand=4.0),
        dict(key="b", run_date=date(2016, 5, 1), loaded_at=datetime(2016, 5, 1, 6), on_hand=5.0),
        dict(key="b", run_date=date(2016, 5, 1), loaded_at=datetime(2016, 5, 1, 6), on_hand=5.0),
    ]
    got = {r.key: r.on_hand for r in snapshot.latest_snapshot(history(spark, rows)).collect()}
    assert got == {"a": 3.0, "b": 5.0}


def test_scrub_keeps_everything_but_commas(spark):
    df = history(spark, [dict(key="a", h1_desc="Tops, Knits", org=" solano ")])
    r = snapshot.scrub_delimiters(df).first()
    assert r.h1_desc == "Tops- Knits" and r.org == " solano "


def test_the_last_of_repeated_keys_is_kept_by_a_single_sort(spark):
    from shelfcut.functions import packed

    entries = spark.createDataFrame([([(2, 1.0), (1, 5.0), (2, 3.0), (1, 4.0), (3, 0.5)],), ([],)], "e array<struct<k int, v double>>")
    kept = entries.select(packed.last_per_key(F.col("e")).alias("e"))
    assert [[tuple(x) for x in r.e] for r in kept.collect()] == [[(1, 4.0), (2, 3.0), (3, 0.5)], []]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") == 1
    for_each = kept._jdf.queryExecution().optimizedPlan().toString().split("filter(")[1]
    assert "sort" not in for_each  # not sorted again for each entry
