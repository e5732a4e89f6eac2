"""Column lists and schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

HISTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("key", T.StringType()),
    ("run_date", T.DateType()),
    ("loaded_at", T.TimestampType()),
    ("org", T.StringType()),
    ("h1", T.IntegerType()),
    ("h2", T.IntegerType()),
    ("h3", T.IntegerType()),
    ("h4", T.IntegerType()),
    ("h5", T.LongType()),
    ("store", T.IntegerType()),
    ("h1_desc", T.StringType()),
    ("h2_desc", T.StringType()),
    ("h3_desc", T.StringType()),
    ("h4_desc", T.StringType()),
    ("plan_name", T.StringType()),
    ("store_grp", T.StringType()),
    ("season_cd", T.StringType()),
    ("reg_price", T.DoubleType()),
    ("disc", T.DoubleType()),
    ("cost", T.DoubleType()),
    ("on_hand", T.DoubleType()),
    ("initial_buy", T.DoubleType()),
    ("predicted_sale", T.DoubleType()),
    ("std_revenue", T.DoubleType()),
    ("initial_pe", T.DoubleType()),
    ("seasonality", T.DoubleType()),
    ("ptd_ratio", T.DoubleType()),
    ("sub", T.DoubleType()),
    ("sal_value", T.DoubleType()),
    ("clearance_flag_final", T.IntegerType()),
    ("egp_flag", T.IntegerType()),
    ("md_count", T.IntegerType()),
    ("md_week", T.StringType()),
    ("high_disc_fact", T.StringType()),
    ("h_dow_fac", T.StringType()),
    ("oh_breakage", T.StringType()),
    ("fwk_extra_percent_off", T.StringType()),
    ("fwk_extra_pc_off_adj", T.StringType()),
    ("fwk_extra_pc_off", T.StringType()),
    ("sign_factor", T.DoubleType()),
    ("circular", T.DoubleType()),
    ("wow_decline", T.DoubleType()),
]

HISTORY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HISTORY_FIELDS])
HISTORY_COLUMNS = [n for n, _ in HISTORY_FIELDS]

# The exported snapshot carries every history column except the landing time.
SNAPSHOT_FIELDS = [(n, t) for n, t in HISTORY_FIELDS if n != "loaded_at"]
SNAPSHOT_COLUMNS = [n for n, _ in SNAPSHOT_FIELDS]

# Numbers the optimiser cannot do without.
REQUIRED_NUMBERS = (
    "reg_price", "disc", "on_hand", "predicted_sale", "initial_pe",
    "seasonality", "ptd_ratio", "sub", "sal_value",
)

# Columns whose change means an item must be optimised again.
OPTIMISER_INPUTS = (
    "reg_price", "disc", "cost", "on_hand", "initial_buy", "predicted_sale",
    "initial_pe", "seasonality", "ptd_ratio", "sub", "sal_value",
    "clearance_flag_final", "egp_flag", "md_count", "org", "season_cd",
    "md_week", "high_disc_fact", "h_dow_fac", "oh_breakage",
    "fwk_extra_percent_off", "fwk_extra_pc_off_adj", "fwk_extra_pc_off",
)

# Report columns.
LABEL_COLUMNS = ["org", "business", "division", "line_cat", "cls_subcat", "season", "store_grp", "plan_id"]

CURRENT_REPORT_FIELDS: list[tuple[str, T.DataType]] = (
    [(c, T.StringType()) for c in LABEL_COLUMNS]
    + [
        ("dlr_avg_reg_price", T.DoubleType()),
        ("dlr_otd", T.LongType()),
        ("current_disc", T.LongType()),
        ("dlr_avg_cost", T.LongType()),
        ("perc_sellthrough", T.LongType()),
        ("unit_onhand", T.DoubleType()),
        ("dlr_rev", T.LongType()),
    ]
    + [(f"md{i}_length", T.StringType()) for i in range(1, 6)]
    + [("num_mds", T.StringType())]
)

WEEKLY_REPORT_FIELDS: list[tuple[str, T.DataType]] = (
    [(c, T.StringType()) for c in LABEL_COLUMNS]
    + [("scenario_type", T.StringType()), ("scenario_id", T.StringType()), ("week", T.LongType())]
    + [(c, T.LongType()) for c in (
        "dlr_rev", "dlr_mar", "dlr_cmd", "units_sold", "unit_onhand",
        "perc_sellthrough", "perc_marg_rate", "perc_checkout_rate")]
)

MARKDOWN_REPORT_FIELDS: list[tuple[str, T.DataType]] = (
    [(c, T.StringType()) for c in LABEL_COLUMNS]
    + [("scenario_type", T.StringType()), ("scenario_id", T.StringType()), ("md_seq", T.StringType()),
       ("md_perc", T.LongType()), ("unit_price", T.DoubleType())]
    + [(c, T.LongType()) for c in (
        "units_sold", "dlr_rev", "perc_sellthrough", "unit_onhand", "dlr_margin", "perc_margin",
        "dlr_cmd", "pane_marg_rate", "pane_fin_st", "pane_cmd", "pane_revenue")]
)
